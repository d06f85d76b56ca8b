"""Named jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination, embedding_duplicates, language_id, mixing, near_duplicates, quality, secret_scan, token_counts,
    toxicity, vector_codes, vector_search, warc,
)
from tidemark.session import work_path
from tidemark.sources.tables import table_path


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _remainder(id_col: str, n: int) -> Column:
    """Splits documents for learning and testing by a checksum of their id."""
    return F.crc32(F.col(id_col).cast("string")) % n


def _scored(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials and random tokens in every document, by position."""
    return secret_scan.scan(_read(spark, base_dir, "documents"))


def document_tokens(
    spark: SparkSession, base_dir: str, model: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Tokens of every document. Give ``cache`` a lasting folder to keep the counts for later runs."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(
        _read(spark, base_dir, "documents"), f"{folder}/{model}", cache or work_path(spark, "token-counts")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mixing.mix(_read(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = _read(spark, base_dir, "documents")
    held_out = _remainder("doc_id", 3) == 1
    model = language_id.fit(docs, ~held_out)
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language_id.identify(marked, model, keep=("doc_id", "held_out"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, base_dir, "documents"), percent=85)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the records."""
    archives = warc.write_archives(_read(spark, base_dir, "pages"), work_path(spark, "archives"))
    return warc.read_archives(archives)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark."""
    found = decontamination.find_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.top_k(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labels of the four fifths that are not held out."""
    docs, held_out = _read(spark, base_dir, "documents"), _remainder("doc_id", 5) == 0
    machine = toxicity.fit(docs, _read(spark, base_dir, "labels"), ~held_out)
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return _scored(toxicity.score(marked, machine, keep=("doc_id", "held_out")), 0.5)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is good, learned from labels of the four fifths that are not held out."""
    docs, held_out = _read(spark, base_dir, "documents"), _remainder("doc_id", 5) == 0
    machine = quality.fit(docs, _read(spark, base_dir, "labels"), ~held_out)
    marked = docs.select("doc_id", "text", "n_chars", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return _scored(quality.score(marked, machine, keep=("doc_id", "held_out")), 0.3)


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings that links of a cosine of at least 0.95 join."""
    return embedding_duplicates.near_duplicates(_read(spark, base_dir, "embeddings"), 0.95)


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as a code of eight codebook entries, with what the code loses."""
    return vector_codes.compress(_read(spark, base_dir, "embeddings"))
