"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of an edge.

    ``edges`` has columns ``a`` and ``b``. Each round links the neighbours of
    every node to their smallest, first the greater ones and then the others
    (large-star, small-star), so paths halve and the number of rounds grows
    with the logarithm of the longest path. A round is written to the shared
    work folder, which cuts lineage and survives lost executors.
    """
    spark, state = edges.sparkSession, None

    def written(df: DataFrame) -> DataFrame:
        path = work_path(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        """Links the neighbours v of each node u to the smallest node among them and u."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        kept = pairs.join(least, "u")
        if large:
            return kept.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.where("m < u").select("u", F.col("m").alias("v"))
        return kept.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(own)

    now = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = star(both, large=True).distinct()
        now = written(star(larger, large=False).distinct())
        seen = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if seen == state:
            break
        state = seen
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
