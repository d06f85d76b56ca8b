"""Prepares a training corpus: from raw documents to a mix of sources.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of tables; ``run`` applies them to the
folder's ``documents`` and writes every step's result to the shared work
folder, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, near_duplicates, quality, secret_scan
from tidemark.session import work_path
from tidemark.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    learned = quality.fit(docs, labels, F.lit(True))
    return quality.keep_good(docs, learned)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces credentials in the texts; no document goes."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the documents that the mix uses, with ``taken``: how many words it takes from each.

    A document column with the name of one of the mix's own gives way to it.
    """
    own = {"doc_id", "size", "source_size", "target", "taken"}
    mixed = mixing.mix(docs, keep=tuple(c for c in docs.columns if c not in own))
    return mixed.where("taken > 0")


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` of ``base_dir``."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for _, stage in STAGES:
        path = work_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
