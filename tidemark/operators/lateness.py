"""Watermarks, lateness audits and windows with allowed lateness, on tables.

The watermark a row sees is ``(highest event time among earlier rows) -
delay - 1``: shared by all keys, null before the first row and never going
back. On a table it is an exclusive running maximum in arrival order, which
``keyed_prefix`` computes over the whole table in blocks (no single-task
window over the full input).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import to_ms
from tidemark.operators.scan import BLOCKS_PER_CORE, DEFAULT_ROWS_PER_BLOCK, Prefix, keyed_prefix, plan_blocks
from tidemark.operators.windows import explode_windows

def with_watermark(
    df: DataFrame, order: str, time_ms: str, delay: int | str = 0, out: str = "watermark_ms",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the watermark each row saw on arrival (null for the first row)."""
    d = to_ms(delay)
    res = keyed_prefix(
        df, [], order, {"__hi": Prefix("max", F.col(time_ms), inclusive=False)}, rows_per_block
    )
    return res.withColumn(out, F.col("__hi") - F.lit(d + 1)).drop("__hi")


def lateness_audit(
    df: DataFrame, order: str, time_ms: str, delay: int | str = 0,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Every row with ``watermark_ms`` and ``late`` (event time at or behind it)."""
    res = with_watermark(df, order, time_ms, delay, "watermark_ms", rows_per_block)
    return res.withColumn(
        "late", F.coalesce(F.col(time_ms) <= F.col("watermark_ms"), F.lit(False))
    )


def _lowest_by_block(spans: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """For each of ``blocks`` the lowest ``mark`` of the ``spans`` that cover it, as ``floor``.

    A span reaches from block ``first`` to ``last``. It is cut into aligned
    runs of 1, 2, 4, ... blocks, at most two of each length, and a block looks
    up the run of each length that it lies in. So neither a long span nor a
    block costs more than ``levels`` rows.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    cut = spans.select("mark", "first", "last", level).withColumns({
        "low": F.expr("shiftright(first + shiftleft(1L, level) - 1, level)"),
        "high": F.expr("shiftright(last + 1, level) - 1"),
    }).where("low <= high")
    ends = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 0, F.col("high")))
    runs = cut.select("mark", "level", F.explode(ends).alias("run")).where("run is not null")
    lowest = runs.groupBy("level", "run").agg(F.min("mark").alias("mark"))
    asked = blocks.select("block", level).withColumn("run", F.expr("shiftright(block, level)"))
    return asked.join(lowest, ["level", "run"]).groupBy("block").agg(F.min("mark").alias("floor"))


def _hold_back(rows: pa.Table, stands: pa.Table, source: str, time_ms: str) -> tuple[list, list]:
    """For each row of a block, in order, the lowest highest time of all sources before it, and whose it is.

    ``stands`` says where the sources stood before the block: each of its
    ``own`` sources, and one more row for the others. Of these, none is ever
    lower than the lowest of all sources at the end of the block, so that one
    stands for them. A heap has the block's own sources by their highest time
    so far.
    """
    before = stands.to_pylist()
    highest = {s["name"]: s["hi"] for s in before if s["own"]}

    def mark(name, hi) -> tuple:
        # Sources that have sent nothing come first, by name.
        return hi is not None, hi or 0, name

    rest = [mark(s["name"], s["hi"]) for s in before if not s["own"]]
    heap = [mark(name, hi) for name, hi in highest.items()]
    heapq.heapify(heap)
    lows, holders = [], []
    for name, t in zip(rows[source].to_pylist(), rows[time_ms].to_pylist()):
        while heap and heap[0] != mark(heap[0][2], highest[heap[0][2]]):
            heapq.heappop(heap)
        seen, hi, holder = min(heap[:1] + rest, default=(False, 0, None))
        lows.append(hi if seen else None)
        holders.append(holder)
        if name is not None and t is not None and (highest[name] is None or t > highest[name]):
            highest[name] = t
            heapq.heappush(heap, mark(name, t))
    return lows, holders


def source_lag_audit(
    df: DataFrame, source: str, order: str, time_ms: str, delay: int | str = 0, rows_per_block: int = 250_000,
) -> DataFrame:
    """With several sources, the combined watermark and the source holding it back.

    The combined watermark is the lowest of the sources' own watermarks, and
    null while some source has sent nothing. ``holding_source`` is a source
    that has sent nothing yet, else the one with the lowest watermark; ties go
    to the smallest name. Rows with a null source see the watermark but don't
    move it; a null time moves nothing either.

    There may be any number of sources. The table is cut into blocks of
    arrival order. Within a block only its own sources can change the lowest
    mark, so a block needs to know where these stood before it, and the lowest
    mark of all sources after it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    plan = plan_blocks(df, order, rows_per_block, cores * BLOCKS_PER_CORE)
    # Rows with a null order come first.
    blocked = df.withColumn("__block", F.coalesce(plan.block_of(F.col(order)) + 1, F.lit(0).cast("long")))
    named = blocked.where(F.col(source).isNotNull())
    by_source = Window.partitionBy(source).orderBy("__block")
    so_far = by_source.rowsBetween(Window.unboundedPreceding, 0)
    marks = named.groupBy(source, "__block").agg(F.max(time_ms).alias("hi")).select(
        source, "__block", F.max("hi").over(so_far).alias("hi"), F.lead("__block").over(by_source).alias("next"),
        F.max("hi").over(by_source.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.row_number().over(by_source).alias("nth"),
    )

    def span(hi: Column, first: Column, last: Column) -> Column:
        mark = F.struct(hi.isNotNull().alias("seen"), hi.alias("hi"), F.col(source).alias("name"))
        return F.struct(mark.alias("mark"), first.alias("first"), last.alias("last"))

    # A mark holds at the end of its block and of all blocks until the source's next one.
    block = F.col("__block")
    holds = span(F.col("hi"), block, F.coalesce(F.col("next") - 1, F.lit(plan.blocks + 1)))
    silent = span(F.lit(None).cast("long"), F.lit(0).cast("long"), block - 1)
    spans = marks.select(F.inline(F.when(F.col("nth") == 1, F.array(holds, silent)).otherwise(F.array(holds))))
    blocks = df.sparkSession.range(plan.blocks + 1).withColumnRenamed("id", "block")
    floors = _lowest_by_block(spans, blocks, (plan.blocks + 2).bit_length())
    stands = marks.select(block.alias("block"), F.lit(True).alias("own"), F.col(source).alias("name"), F.col("before").alias("hi")).unionByName(
        floors.select("block", F.lit(False).alias("own"), "floor.name", "floor.hi")
    )
    d, names = to_ms(delay), df.columns
    kind = df.schema[source].dataType.simpleString()

    def audit(rows: pa.Table, stands: pa.Table) -> pa.Table:
        rows = rows.sort_by([(order, "ascending")])
        lows, holders = _hold_back(rows, stands, source, time_ms)
        stamps = pa.array([None if low is None else low - d - 1 for low in lows], pa.int64())
        out = rows.select(names)
        return out.append_column("watermark_ms", stamps).append_column(
            "holding_source", pa.array(holders, rows.schema.field(source).type)
        )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    # The rows are dealt out by block once; where the sources stood comes to them beside, not joined to each row.
    return blocked.groupBy("__block").cogroup(stands.groupBy("block")).applyInArrow(
        audit, ", ".join([*fields, "watermark_ms bigint", f"holding_source {kind}"])
    )


def expand_late_windows(
    df: DataFrame, time_ms: str, watermark: str, size_ms: int, slide_ms: int, lateness_ms: int,
) -> DataFrame:
    """One row per (row, window) the row joins, with ``__ws``, ``__end`` and ``__on_time``.

    A row joins a window while ``end - 1 + lateness > wm`` (or wm is null);
    it is on time while ``wm < end - 1``.
    """
    wm = F.col(watermark)
    return (
        explode_windows(df, time_ms, size_ms, slide_ms)
        .withColumn("__end", F.col("__ws") + F.lit(size_ms))
        .where(wm.isNull() | (F.col("__end") - 1 + lateness_ms > wm))
        .withColumn("__on_time", wm.isNull() | (wm < F.col("__end") - 1))
    )


def window_with_lateness(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    time_ms: str,
    watermark: str,
    value: str,
    size: int | str = "10 seconds",
    slide: int | str = "5 seconds",
    lateness: int | str = "2 seconds",
) -> DataFrame:
    """Sliding windows that fire on time and fire again for each late row.

    Input rows carry the watermark they saw. A window fires once on time over
    the rows that arrived before the watermark passed its end; each later
    row still within the allowed lateness fires it again with the cumulative
    result up to and including that row (``trigger`` holds its order value;
    null on time). Because the watermark never goes back, all on-time rows of
    a window arrive before its late rows, so a repeat firing is the on-time
    aggregate plus a running aggregate over the few late rows.

    Output: key, window_start_ms, window_end_ms, trigger, value_sum, rows,
    last_time (time of the latest row counted).
    """
    keys = list(key)
    size_ms, slide_ms, late_ms = to_ms(size), to_ms(slide), to_ms(lateness)
    joined = expand_late_windows(df, time_ms, watermark, size_ms, slide_ms, late_ms)
    on_time = (
        joined.where("__on_time")
        .groupBy(*keys, "__ws")
        .agg(
            F.sum(value).alias("__s"), F.count(F.lit(1)).alias("__n"),
            F.max_by(time_ms, order).alias("__last"),
        )
    )
    lw = Window.partitionBy(*keys, "__ws").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    late = (
        joined.where(~F.col("__on_time"))
        .select(
            *keys, "__ws", F.col(order).alias("trigger"), F.col(time_ms).alias("__t"),
            F.sum(value).over(lw).alias("__ls"), F.count(F.lit(1)).over(lw).alias("__ln"),
        )
        .join(on_time, [*keys, "__ws"], "left")
        .select(
            *keys, "__ws", "trigger",
            (F.coalesce(F.col("__s"), F.lit(0.0)) + F.col("__ls")).alias("value_sum"),
            (F.coalesce(F.col("__n"), F.lit(0)) + F.col("__ln")).alias("rows"),
            F.col("__t").alias("last_time"),
        )
    )
    fired = on_time.select(
        *keys, "__ws", F.lit(None).cast("long").alias("trigger"),
        F.col("__s").alias("value_sum"), F.col("__n").alias("rows"), F.col("__last").alias("last_time"),
    ).unionByName(late)
    return fired.select(
        *keys, F.col("__ws").alias("window_start_ms"),
        (F.col("__ws") + F.lit(size_ms)).alias("window_end_ms"),
        "trigger", "value_sum", "rows", "last_time",
    )


def late_rows(
    df: DataFrame, time_ms: str, watermark: str,
    size: int | str = "10 seconds", slide: int | str = "5 seconds", lateness: int | str = "2 seconds",
) -> DataFrame:
    """Rows too late for every window they belong to (the side output).

    A row is dropped from all its windows when even its last window has
    expired: ``last_end - 1 + lateness <= wm``.
    """
    size_ms, slide_ms, late_ms = to_ms(size), to_ms(slide), to_ms(lateness)
    t = F.col(time_ms)
    last_end = t - F.pmod(t, F.lit(slide_ms)) + F.lit(size_ms)
    return df.where(F.col(watermark).isNotNull() & (last_end - 1 + late_ms <= F.col(watermark)))


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each group in turn, from rows sorted by ``keys`` (none of them null)."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        new = np.zeros(len(batch), bool)
        for k in keys:
            values = batch[k].to_numpy()
            new[1:] |= values[1:] != values[:-1]
            new[0] |= not held or held[-1][k].iloc[-1] != values[0]
        starts = np.flatnonzero(new)
        if not len(starts):
            held.append(batch)
            continue
        if held:
            yield pd.concat([*held, batch.iloc[: starts[0]]])
        for a, b in zip(starts, starts[1:]):
            yield batch.iloc[a:b]
        held = [batch.iloc[starts[-1] :]]
    if held:
        yield pd.concat(held)


def _fired_by(times: np.ndarray, watermarks: np.ndarray, period_ms: int) -> np.ndarray:
    """For each row, the later row that fires a timer set by it; the number of rows if none does."""
    return np.maximum(np.searchsorted(watermarks, times + period_ms), np.arange(1, len(times) + 1))


_SMALLEST, _GREATEST = -(2**63), 2**63 - 1
_BLOCK_KEYS = ["none", "key", "block"]


def periodic_count(
    df: DataFrame, key: str, order: str, time_ms: str, watermark: str,
    period: int | str = "10 seconds", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Per key, a timer set ``period`` after a row emits the key's cumulative count.

    A row that finds no pending timer sets one at its time + period; the
    first later row of the key whose watermark has reached it emits the count
    of the key's earlier rows and clears it, then counts itself and sets the
    next one. A timer still pending after the key's last row is emitted with
    the total.

    Each deadline depends on the one before, but a block of rows needs to know
    only the deadline pending at its start. That lies at most ``period`` after
    the key's highest time so far, so few rows can be the first to fire. Three
    steps follow, whatever the number of blocks:

    1. every (key, block) lists which deadline it leaves for each it may get;
    2. these short lists are chained per key;
    3. every (key, block) emits its firings from the deadline it does get.

    A hot key is so spread over its blocks; a key that fits into one is not cut.
    """
    period_ms, kind = to_ms(period), dict(df.dtypes)[key]
    plan = plan_blocks(df, order, rows_per_block)
    earlier = {"highest": Prefix("max", F.col("time"), inclusive=False), "base": Prefix("count", F.lit(1), inclusive=False)}
    rows = df.select(
        F.isnull(key).alias("none"), F.coalesce(F.col(key), F.lit("0").cast(kind)).alias("key"),
        F.coalesce(plan.block_of(F.col(order)), F.lit(-1)).alias("block"), F.col(order).alias("order"),
        F.col(time_ms).alias("time"), F.coalesce(F.col(watermark), F.lit(_SMALLEST)).alias("watermark"),
    )
    # Only keys with more rows than a block are cut. All the others, however many, stay in one piece.
    busy = rows.groupBy("none", "key").count().where(F.col("count") > rows_per_block).select("none", "key", F.lit(True).alias("busy"))
    whole = F.col("busy").isNull() & (F.col("block") > 0)
    rows = keyed_prefix(rows, ["none", "key"], "order", earlier, rows_per_block, plan).join(F.broadcast(busy), ["none", "key"], "left")
    dealt = rows.withColumn("block", F.when(whole, 0).otherwise(F.col("block"))).drop("busy").repartition(*_BLOCK_KEYS)

    def list_exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, _BLOCK_KEYS):
            times, wms = group["time"].to_numpy(), group["watermark"].to_numpy()
            after, last = _fired_by(times, wms, period_ms), np.arange(len(times))
            last = np.where(after < len(times), after, last)
            while (last[last] != last).any():
                last = last[last]
            first = group["highest"].iloc[0]
            if pd.isna(first):
                upto, exits = [_GREATEST], [times[last[0]] + period_ms]
            else:
                rising = np.append(True, (wms[1:] > wms[:-1]) & (wms[:-1] < int(first) + period_ms))
                upto, exits = wms[rising], times[last[rising]] + period_ms
                differ = np.append(exits[1:] != exits[:-1], True)
                upto, exits = upto[differ], exits[differ]
            yield pd.DataFrame({**{k: [group[k].iloc[0]] for k in _BLOCK_KEYS}, "upto": [upto], "exits": [exits]})

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, deadline = None, None
        for batch in batches:
            entries = []
            for none, k, upto, exits in zip(*(batch[c] for c in ("none", "key", "upto", "exits"))):
                if (none, k) != current:
                    current, deadline = (none, k), None
                entries.append(deadline)
                at = 0 if deadline is None else int(np.searchsorted(upto, deadline))
                deadline = int(exits[at]) if at < len(exits) else deadline
            yield batch[_BLOCK_KEYS].assign(entry=pd.array(entries, "Int64"))

    def fire(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, _BLOCK_KEYS):
            times, wms = group["time"].to_numpy(), group["watermark"].to_numpy()
            after = _fired_by(times, wms, period_ms)
            none, k, base, entry, last = (group[c].iloc[0] for c in ("none", "key", "base", "entry", "last"))
            if entry == _SMALLEST:  # the key's first row only sets a timer
                deadline, at = times[0] + period_ms, after[0]
            else:
                deadline, at = entry, np.searchsorted(wms, entry)
            fired = []
            while at < len(times):
                fired.append((deadline, base + at))
                deadline, at = times[at] + period_ms, after[at]
            if last:
                fired.append((deadline, base + len(times)))
            if fired:
                out = pd.DataFrame(fired, columns=["timer_ms", "readings"])
                out.insert(0, key, pd.Series([None if none else k] * len(out), dtype=group["key"].dtype if not none else object))
                yield out

    own = f"none boolean, key {kind}, block bigint"
    exits = dealt.sortWithinPartitions(*_BLOCK_KEYS, "order").mapInPandas(
        list_exits, f"{own}, upto array<bigint>, exits array<bigint>"
    )
    entries = exits.repartition("none", "key").sortWithinPartitions(*_BLOCK_KEYS).mapInPandas(chain, f"{own}, entry bigint")
    entries = entries.select(
        *_BLOCK_KEYS, F.coalesce("entry", F.lit(_SMALLEST)).alias("entry"),
        F.lead("block").over(Window.partitionBy("none", "key").orderBy("block")).isNull().alias("last"),
    )
    return dealt.join(entries, _BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS, "order").mapInPandas(
        fire, f"`{key}` {kind}, timer_ms bigint, readings bigint"
    )
