"""Running aggregates: one output row per input row, per key in arrival order.

Each function takes the key columns, the arrival-order column and the value
column by name and returns the input rows with the running result added.
All of them run through ``keyed_prefix``, so a hot key is split into blocks
instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_ROWS_PER_BLOCK, Prefix, keyed_prefix


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _first_fields(order: str, fields: Sequence[str]) -> Column:
    return F.struct(F.col(order).alias("__o"), *[F.col(f) for f in fields])


def running_fold(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    kind: str,
    keep_first: Sequence[str] = (),
    out: str | None = None,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Running ``sum``, ``min`` or ``max`` of ``value``.

    The columns in ``keep_first`` are replaced by those of the key's first
    row, as a reducer that only updates one field leaves the others.
    """
    out = out or value
    measures = {"__run": Prefix(kind, F.col(value))}
    if keep_first:
        measures["__first"] = Prefix("min", _first_fields(order, keep_first))
    res = keyed_prefix(df, _keys(key), order, measures, rows_per_block)
    for f in keep_first:
        res = res.withColumn(f, F.col("__first").getField(f))
    res = res.withColumn(out, F.col("__run"))
    return res.drop("__run", "__first")


def running_sum(df, key, order, value, keep_first=(), out=None, rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Running sum of ``value``; other fields from the key's first row."""
    return running_fold(df, key, order, value, "sum", keep_first, out, rows_per_block)


def running_min(df, key, order, value, keep_first=(), out=None, rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Running minimum of ``value``; other fields from the key's first row."""
    return running_fold(df, key, order, value, "min", keep_first, out, rows_per_block)


def running_max(df, key, order, value, keep_first=(), out=None, rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Running maximum of ``value``; other fields stay the key's first row's."""
    return running_fold(df, key, order, value, "max", keep_first, out, rows_per_block)


def running_best(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    value: str,
    fields: Sequence[str],
    highest: bool,
    latest_wins_tie: bool,
    out: str = "best",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """The whole row with the lowest or highest ``value`` so far, as a struct.

    ``out`` holds ``order`` under its own name and every column in ``fields``.
    Ties go to the earliest row unless ``latest_wins_tie``.
    """
    # Structs compare field by field: value first, then the tie-breaker.
    tie = F.col(order) if (latest_wins_tie == highest) else -F.col(order)
    cand = F.struct(
        F.col(value).alias("__v"), tie.alias("__t"),
        F.col(order).alias(order), *[F.col(f).alias(f) for f in fields if f != order],
    )
    res = keyed_prefix(
        df, _keys(key), order, {"__best": Prefix("max" if highest else "min", cand)}, rows_per_block
    )
    keep = [order] + [f for f in fields if f != order]
    return res.withColumn(
        out, F.struct(*[F.col("__best").getField(f).alias(f) for f in keep])
    ).drop("__best")


def running_min_by(df, key, order, value, fields, out="best", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Row with the lowest value so far; the earliest wins a tie."""
    return running_best(df, key, order, value, fields, False, False, out, rows_per_block)


def running_max_by(df, key, order, value, fields, out="best", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Row with the highest value so far; the earliest wins a tie."""
    return running_best(df, key, order, value, fields, True, False, out, rows_per_block)


def running_peak(df, key, order, value, fields, out="best", rows_per_block=DEFAULT_ROWS_PER_BLOCK):
    """Row with the highest value so far; the latest wins a tie."""
    return running_best(df, key, order, value, fields, True, True, out, rows_per_block)


def running_avg(
    df: DataFrame, key, order: str, value: str, out: str = "avg",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Running mean of ``value`` (sum and count carried together)."""
    res = keyed_prefix(
        df, _keys(key), order,
        {"__s": Prefix("sum", F.col(value)), "__n": Prefix("count", F.col(value))},
        rows_per_block,
    )
    return res.withColumn(out, F.col("__s") / F.col("__n")).drop("__s", "__n")


def running_count(
    df: DataFrame, key, order: str, out: str = "count",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Number of the key's rows up to and including this one."""
    return keyed_prefix(df, _keys(key), order, {out: Prefix("count", F.lit(1))}, rows_per_block)


def previous_row(
    df: DataFrame, key, order: str, fields: Sequence[str], out: str = "prev",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """The key's previous row as a struct of ``fields``; null at the first row."""
    return keyed_prefix(
        df, _keys(key), order,
        {out: Prefix("prev", F.struct(*[F.col(f) for f in fields]))},
        rows_per_block,
    )


def running_concat(
    df: DataFrame, key, order: str, value: str, out: str = "history",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Everything seen so far for the key, joined with no separator.

    The output grows with the square of a key's row count; that is the
    operator's meaning, not a plan choice.
    """
    return keyed_prefix(df, _keys(key), order, {out: Prefix("concat", F.col(value))}, rows_per_block)


def running_reduce_demo(
    df: DataFrame, key, order: str, time_col: str, value: str,
    step: int = 3, bump: float = 1.0, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """A non-associative fold in its closed form.

    The fold keeps the accumulator's time plus ``step`` and the new row's
    value plus ``bump``; the first row passes unchanged. Row n > 1 therefore
    gets the first time + step*(n-1) and its own value + bump.
    """
    res = keyed_prefix(
        df, _keys(key), order,
        {"__n": Prefix("count", F.lit(1)),
         "__first": Prefix("min", F.struct(F.col(order).alias("o"), F.col(time_col).alias("t")))},
        rows_per_block,
    )
    later = F.col("__n") > 1
    return (
        res.withColumn(time_col, F.when(later, F.col("__first.t") + F.lit(step) * (F.col("__n") - 1))
                       .otherwise(F.col(time_col)))
        .withColumn(value, F.when(later, F.col(value) + F.lit(bump)).otherwise(F.col(value)))
        .drop("__n", "__first")
    )
