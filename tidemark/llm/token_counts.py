"""Token counts through a cache of digests.

Counting tokens is the dear part, and corpora repeat themselves within a run
and between runs. The cache is a Parquet table of (content digest, tokenizer
digest, count). A run looks up the distinct contents of its documents, encodes
only those that are missing, appends them to the cache, and joins the counts
back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import pieces, spread
from tidemark.session import work_path

_CACHE = "content binary, tokenizer string, n_tokens long"


def normalised(text: Column) -> Column:
    """What the tokenizer sees of a text: null is empty, and U+2581 is a space.

    Holds for models whose own normalizer is the identity; they write a space
    as U+2581, so the two can't be told apart and give the same tokens.
    """
    return F.translate(F.coalesce(text, F.lit("")), "▁", " ")


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an empty table if nothing has been stored yet."""
    try:
        return spark.read.schema(_CACHE).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], _CACHE)


def count_tokens(
    docs: DataFrame, model_file: str, cache: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model_file`` is a SentencePiece model on the driver; Spark sends it to
    the executors. ``cache`` is a folder that all of them reach. Begin, end
    and added special tokens don't count. A null text is an empty one. Other
    columns are ignored. Two runs at once may both append a content; lookups
    then take one of the equal counts.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        blob = f.read()
    tokenizer = hashlib.sha256(blob).hexdigest()
    if sentencepiece.SentencePieceProcessor(model_proto=blob).encode("a▁ b") != (
        sentencepiece.SentencePieceProcessor(model_proto=blob).encode("a  b")
    ):
        raise ValueError("the model normalizes text itself, so equal digests may hide different counts")
    spark.sparkContext.addFile(model_file)
    name = model_file.rpartition("/")[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))
        for piece in pieces(batches, "text", 1 << 18):
            counts = [len(t) for t in model.encode(piece.column("text").to_pylist(), num_threads=1)]
            yield pa.record_batch(
                [piece.column("content"), pa.array([tokenizer] * len(counts)), pa.array(counts, pa.int64())],
                ["content", "tokenizer", "n_tokens"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("raw")).select(
        "id", F.octet_length("raw").cast("long").alias("n_bytes"), normalised(F.col("raw")).alias("text")
    ).withColumn("content", F.unhex(F.sha2("text", 256)))
    stored = lambda: (
        read_cache(spark, cache).where(F.col("tokenizer") == tokenizer)
        .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    )
    work = work_path(spark, "contents")
    rows.select("id", "n_bytes", "content", spread(rows, "id", "n_bytes").alias("part")).write.parquet(work)
    keys = spark.read.parquet(work)
    misses = (
        rows.groupBy("content").agg(F.first("text").alias("text"))
        .join(stored().select("content"), "content", "left_anti")
    )
    misses.select("content", "text").mapInArrow(encode, _CACHE).write.mode("append").parquet(cache)
    # A common text is spread over many parts, each of which takes its count along.
    counts = keys.select("content", "part").distinct().join(stored(), "content")
    return keys.join(counts, ["content", "part"]).select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
