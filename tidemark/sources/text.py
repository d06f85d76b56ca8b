"""Text sources: files read one row per line, and socket streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder as one ``value`` row per line, unchanged."""
    return spark.read.text(path)


def read_lines_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """New text files landing in ``path`` as an unbounded stream of lines."""
    r = spark.readStream.format("text")
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.load(path)


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """An unbounded stream of lines from a TCP socket (testing and demos only:
    the socket source keeps no offsets, so it cannot recover after a failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
