"""Named jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is the folder that holds one Parquet dataset per table
(``readings.parquet``, ``transactions.parquet``, ...). Extra keyword
parameters carry the defaults of each job.
"""
