"""Write a job's accepted and set-aside rows in one pass.

Rows carry an ``outcome`` column; one write partitions them into
``outcome=accepted`` and ``outcome=quarantined`` folders, so the input is
scanned once and both outputs always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_outcomes(df: DataFrame, path: str, reason: str = "reason") -> None:
    """Write to a new folder; an existing ``path`` is an error, never replaced."""
    (
        df.withColumn("outcome", F.when(F.col(reason).isNull(), ACCEPTED).otherwise(QUARANTINED))
        .write.mode("errorifexists")
        .partitionBy("outcome")
        .parquet(path)
    )


def read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == outcome).drop("outcome")
