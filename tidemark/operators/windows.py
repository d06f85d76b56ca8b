"""Event-time, arrival-time and count windows.

Time windows are computed from epoch-millisecond (or arrival-microsecond)
longs: a row's window start is a floor, so a tumbling window is a plain
``groupBy`` with partial aggregation, and a sliding window first expands
each row into its ``ceil(size/slide)`` windows. Session windows and count
windows depend on order within a key and go through the block-split scan so
that a hot key does not serialise the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_to, ms_to_timestamp, to_ms
from tidemark.operators.scan import DEFAULT_ROWS_PER_BLOCK, Prefix, keyed_prefix, plan_blocks


def _keys(key) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def _bounds(start_ms: Column, size_ms: int) -> list[Column]:
    return [
        ms_to_timestamp(start_ms).alias("window_start"),
        ms_to_timestamp(start_ms + F.lit(size_ms)).alias("window_end"),
    ]


def tumbling_window(
    df: DataFrame, key, time_ms: str, aggs: dict[str, Column], size: int | str = "5 seconds"
) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[start, start + size)``."""
    size_ms = to_ms(size)
    return (
        df.withColumn("__ws", floor_to(F.col(time_ms), size_ms))
        .groupBy(*_keys(key), "__ws")
        .agg(*_aliased(aggs))
        .select(*_keys(key), *_bounds(F.col("__ws"), size_ms), *aggs)
    )


def _aliased(aggs: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in aggs.items()]


def candidate_starts(time_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the ``ceil(size/slide)`` window starts that may hold ``time_ms``;
    keep those with ``time_ms < start + size``."""
    last = floor_to(time_ms, slide_ms)
    n = math.ceil(size_ms / slide_ms)
    return F.array(*[last - F.lit(k * slide_ms) for k in range(n)])


def explode_windows(df: DataFrame, time_ms: str, size_ms: int, slide_ms: int, out: str = "__ws") -> DataFrame:
    """One row per (row, sliding window holding it), with the start in ``out``.

    A plain explode followed by a filter stays inside generated code.
    """
    return df.withColumn(out, F.explode(candidate_starts(F.col(time_ms), size_ms, slide_ms))).where(
        F.col(time_ms) < F.col(out) + F.lit(size_ms)
    )


def sliding_window(
    df: DataFrame, key, time_ms: str, aggs: dict[str, Column],
    size: int | str = "10 seconds", slide: int | str = "5 seconds", rows_per_task: int = 200_000,
) -> DataFrame:
    """Aggregate per key over windows of ``size`` starting every ``slide``.

    Where many rows share their windows, each task combines its own rows
    before the shuffle. Where few do, that would only fill a task's memory
    with about as many groups as rows, so the rows are dealt out first, most
    of them once, about ``rows_per_task`` to a task. One small aggregate job
    estimates which it is; the result is the same either way.
    """
    size_ms, slide_ms = to_ms(size), to_ms(slide)
    keys, n = _keys(key), math.ceil(size_ms / slide_ms)
    last = floor_to(time_ms, slide_ms)
    # The rows of each key and slide, counted for those whose hash is a multiple of 64.
    some = df.where(F.col(time_ms).isNotNull()).select(F.xxhash64(*keys, last).alias("hash")).where("hash % 64 = 0")
    found = some.groupBy("hash").count().agg(F.count("*").alias("slides"), F.sum("count").alias("rows")).first()
    rows = found["rows"] or 0
    if rows > n * found["slides"]:
        groups = explode_windows(df, time_ms, size_ms, slide_ms).groupBy(*keys, "__ws")
    else:
        # A span is so long that few rows have windows in two of them, and so short that a common key has many.
        span_ms = 100 * n * slide_ms
        spans = F.array_distinct(F.array(floor_to(last, span_ms), floor_to(last - F.lit((n - 1) * slide_ms), span_ms)))
        tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(64 * rows / rows_per_task))
        dealt = df.withColumn("__span", F.explode(spans)).repartition(tasks, *keys, "__span")
        groups = explode_windows(dealt, time_ms, size_ms, slide_ms).where(
            floor_to("__ws", span_ms) == F.col("__span")
        ).groupBy(*keys, "__span", "__ws")
    return groups.agg(*_aliased(aggs)).select(*keys, *_bounds(F.col("__ws"), size_ms), *aggs)


def arrival_window(
    df: DataFrame, key, arrival: str, aggs: dict[str, Column], size: int | str = "5 seconds"
) -> DataFrame:
    """Tumbling windows on an arrival-clock ``TIMESTAMP`` column (microseconds)."""
    size_us = to_ms(size) * 1000
    us = F.unix_micros(F.col(arrival))
    return (
        df.withColumn("__ws", us - F.pmod(us, F.lit(size_us)))
        .groupBy(*_keys(key), "__ws")
        .agg(*_aliased(aggs))
        .select(
            *_keys(key),
            F.timestamp_micros(F.col("__ws")).alias("window_start"),
            F.timestamp_micros(F.col("__ws") + F.lit(size_us)).alias("window_end"),
            *aggs,
        )
    )


# A mergeable measure: the aggregate over rows of a session fragment and how
# fragment values merge: "sum", "min", "max", or "max_by:<measure>" (the
# value of the fragment with the greatest value of another measure).
Mergeable = tuple[Column, str]

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def _merge(name: str, how: str) -> Column:
    if how.startswith("max_by:"):
        return F.max_by(F.col(name), F.col(how.split(":", 1)[1]))
    return _MERGE[how](F.col(name))


def session_window(
    df: DataFrame,
    key,
    time_ms: str,
    order: str,
    measures: dict[str, Mergeable],
    gap: int | str = "10 seconds",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per-key sessions: a pause longer than ``gap`` starts a new one.

    Rows exactly ``gap`` apart share a session. Output: key, window_start (the
    first time), window_end (last time + gap) and each measure.

    The time axis is cut into blocks; sessions are found inside each
    (key, block) and only the first and last fragment of each block can merge
    across a boundary, so the merge step sees at most two rows per block.
    """
    keys = _keys(key)
    gap_ms = to_ms(gap)
    t = F.col(time_ms)
    plan = plan_blocks(df, time_ms, rows_per_block)
    w = Window.partitionBy(*keys, "__blk").orderBy(time_ms, order)
    # A task for each block at least, so that a task's share does not grow with the table.
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), plan.blocks)
    marked = (
        df.withColumn("__blk", plan.block_of(t))
        .repartition(tasks, *keys, "__blk")
        .withColumn("__prev", F.lag(t).over(w))
        .withColumn(
            "__new",
            F.when(F.col("__prev").isNull() | (t - F.col("__prev") > gap_ms), 1).otherwise(0),
        )
        .withColumn("__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    frags = marked.groupBy(*keys, "__blk", "__sid").agg(
        F.min(t).alias("__start"), F.max(t).alias("__end"),
        *[agg.alias(name) for name, (agg, _) in measures.items()],
    )
    fw = Window.partitionBy(*keys, "__blk")
    frags = frags.withColumn("__nfr", F.max("__sid").over(fw))
    edge = (F.col("__sid") == 1) | (F.col("__sid") == F.col("__nfr"))
    interior = frags.where(~edge).drop("__nfr")
    bw = Window.partitionBy(*keys).orderBy("__blk", "__sid")
    boundary = (
        frags.where(edge)
        .withColumn("__pend", F.lag("__end").over(bw))
        .withColumn(
            "__new2",
            F.when(F.col("__pend").isNull() | (F.col("__start") - F.col("__pend") > gap_ms), 1)
            .otherwise(0),
        )
        .withColumn("__sid2", F.sum("__new2").over(bw.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "__sid2")
        .agg(
            F.min("__start").alias("__start"), F.max("__end").alias("__end"),
            *[_merge(name, m).alias(name) for name, (_, m) in measures.items()],
        )
    )
    cols = [*keys, "__start", "__end", *measures]
    merged = interior.select(*cols).unionByName(boundary.select(*cols))
    return merged.select(
        *keys,
        ms_to_timestamp(F.col("__start")).alias("window_start"),
        ms_to_timestamp(F.col("__end") + F.lit(gap_ms)).alias("window_end"),
        *measures,
    )


def count_window(
    df: DataFrame,
    key,
    order: str,
    aggs: dict[str, Column],
    n: int = 5,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per key, one result for every ``n`` consecutive rows; a short tail emits nothing.

    With ``key`` empty the rows are numbered across the whole table. Output:
    key, ``group_no`` (1-based) and the aggregates.
    """
    keys = _keys(key)
    numbered = keyed_prefix(df, keys, order, {"__rn": Prefix("count", F.lit(1))}, rows_per_block)
    return (
        numbered.withColumn("group_no", F.floor((F.col("__rn") - 1) / n).cast("long") + 1)
        .groupBy(*keys, "group_no")
        .agg(F.count(F.lit(1)).alias("__size"), *_aliased(aggs))
        .where(F.col("__size") == n)
        .drop("__size")
    )


def sliding_count_window(
    df: DataFrame,
    key,
    order: str,
    aggs: dict[str, Column],
    size: int = 5,
    slide: int = 3,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per key, at every ``slide``-th row, aggregate the last ``size`` rows.

    The first firing can cover fewer than ``size`` rows. Each row is copied
    once into every firing that covers it (about size/slide copies), so the
    result is a plain group-by with no per-key sort. Output: key,
    ``fire_no`` (the ordinal of the firing row) and the aggregates; the
    ordinal of each row is available to ``aggs`` as ``__rn``.
    """
    keys = _keys(key)
    numbered = keyed_prefix(df, keys, order, {"__rn": Prefix("count", F.lit(1))}, rows_per_block)
    rn = F.col("__rn")
    first = F.ceil(rn / slide).cast("long") * slide
    last = rn + (size - 1)
    fires = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )
    return (
        numbered.withColumn("fire_no", F.explode(fires))
        .groupBy(*keys, "fire_no")
        .agg(F.max("__rn").alias("__top"), *_aliased(aggs))
        .where(F.col("__top") == F.col("fire_no"))
        .drop("__top")
    )
