"""Row-wise transforms: projection, filters, splitting, tokens, unions.

They behave the same on batch and streaming DataFrames and compile to
whole-stage generated code; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import col_of


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One row out per row in."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def filter_keyword(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Rows whose ``column`` contains ``keyword`` as a literal, case-sensitive substring."""
    return df.where(F.col(column).contains(F.lit(keyword)))


def key_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Bring each key's rows into one partition, rows unchanged."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def split_fragments(c: str | Column, sep: str) -> Column:
    """Array of the pieces of ``c`` split at every ``sep``.

    Trailing empty pieces are dropped; inner and leading ones are kept; a
    value made only of separators gives an empty array.
    """
    quoted = "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(col_of(c), "(" + quoted + ")+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def split_explode(df: DataFrame, column: str, sep: str = "_") -> DataFrame:
    """One row per fragment of ``column``, with its 1-based ``pos``."""
    return df.select(
        "*", F.posexplode(split_fragments(column, sep)).alias("__p", "fragment")
    ).withColumn("pos", (F.col("__p") + 1).cast("int")).drop("__p")


def word_tokens(c: str | Column) -> Column:
    """Lower-cased word tokens of ``c``.

    The text is lower-cased first (Unicode rules) and then split at every
    character that is not an ASCII letter, digit or underscore; empty pieces
    are dropped.
    """
    pieces = F.split(F.lower(col_of(c)), "[^a-z0-9_]+", -1)
    return F.array_remove(pieces, "")


def tokenize(df: DataFrame, column: str, out: str = "token") -> DataFrame:
    """One row per token of ``column`` with its 1-based ``pos`` among the line's tokens."""
    return df.select(
        "*", F.posexplode(word_tokens(column)).alias("__p", out)
    ).withColumn("pos", (F.col("__p") + 1).cast("int")).drop("__p")


def union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of every input, duplicates kept, matched by column name."""
    out = df
    for o in others:
        out = out.unionByName(o)
    return out


def co_map(
    left: DataFrame,
    right: DataFrame,
    left_exprs: Sequence[Column],
    right_exprs: Sequence[Column],
) -> DataFrame:
    """Map each input its own way into one output (missing columns are null)."""
    return left.select(*left_exprs).unionByName(
        right.select(*right_exprs), allowMissingColumns=True
    )
