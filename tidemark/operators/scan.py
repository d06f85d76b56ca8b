"""Running (prefix) aggregates in arrival order that stay parallel under skew.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task; if one sensor or account holds a third of the rows, that task holds a
third of the job. ``keyed_prefix`` splits the order column into blocks of a
bounded number of rows, deals the table by (key, block) and computes each
running measure in two levels:

1. a window over (key, block) for the part inside the block;
2. the carry into each block: the same measure over the key's earlier blocks,
   a window over one summary row for each block, taken from its last row.

Because ``order`` is unique, a (key, block) group never holds many more rows
than wanted, whatever the key's share of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of arrival order. A block is the unit of work of the
# second level; a hot key's share of one block is at most this many rows.
DEFAULT_ROWS_PER_BLOCK = 2_000_000

_BLOCK = "__block"

# A whole-table carry table (one row per block) is broadcast up to this many
# blocks; beyond it, it is joined by shuffle.
MAX_BROADCAST_CARRIES = 1_000_000


@dataclass(frozen=True)
class Prefix:
    """One running measure.

    ``kind`` is one of ``sum``, ``count``, ``min``, ``max`` (any orderable
    type, structs included, which gives arg-min and arg-max), ``prev`` (the
    value at the previous row of the key, null at the first) or ``concat``
    (the strings so far joined with no separator; nulls add nothing).
    ``inclusive`` says whether the current row is part of its own prefix.
    """

    kind: str
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class BlockPlan:
    """Cuts an order column at ``starts``, and each piece into ``per_piece`` blocks of equal width.

    The last start is the end of the last piece. Values before the first
    piece or after the last belong to the nearest block.
    """

    starts: tuple[int, ...]
    per_piece: int

    @property
    def blocks(self) -> int:
        return (len(self.starts) - 1) * self.per_piece

    def width(self, piece: int) -> int:
        return -(-(self.starts[piece + 1] - self.starts[piece]) // self.per_piece)

    def block_of(self, order: Column) -> Column:
        """The number of the block, from 0; null for null."""

        def among(first: int, last: int) -> Column:
            # Halves the pieces, so that a row is compared with few of the starts.
            if first == last:
                if self.per_piece == 1:
                    return F.lit(first).cast("long")
                inside = F.floor((order - F.lit(self.starts[first])) / F.lit(self.width(first))).cast("long")
                return F.lit(first * self.per_piece) + F.greatest(F.lit(0), F.least(inside, F.lit(self.per_piece - 1)))
            middle = (first + last + 1) // 2
            return F.when(order < F.lit(self.starts[middle]), among(first, middle - 1)).otherwise(among(middle, last))

        return F.when(order.isNotNull(), among(0, len(self.starts) - 2))


# A whole-table scan is split into at least this many blocks per core, so it
# never runs as one task.
BLOCKS_PER_CORE = 2
# The order column is cut at so many of its percentiles at most.
_PIECES = 100


def plan_blocks(df: DataFrame, order: str, rows_per_block: int, min_blocks: int = 1) -> BlockPlan:
    """Cut ``order`` into blocks of about ``rows_per_block`` rows.

    One small aggregate job. The cuts lie at percentiles, so neither a burst
    of rows nor a few outliers fill a block; only rows that share one value
    can't be parted. There are about ``min_blocks`` blocks or more when there
    are as many rows.
    """
    row = df.agg(
        F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n"),
        F.percentile_approx(order, [i / _PIECES for i in range(1, _PIECES)], 1_000).alias("at"),
    ).first()
    lo, hi, n = row["lo"] or 0, row["hi"] or 0, row["n"]
    wanted = max(math.ceil(n / rows_per_block), min(min_blocks, n), 1)
    pieces = min(wanted, _PIECES)
    cuts = {row["at"][i * _PIECES // pieces - 1] for i in range(1, pieces)}
    return BlockPlan((lo, *sorted(c for c in cuts if lo < c <= hi), hi + 1), math.ceil(wanted / pieces))


def _frame(w, inclusive: bool):
    return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _window_measure(p: Prefix, w) -> Column:
    if p.kind == "prev":
        return F.lag(F.struct(p.expr.alias("v"))).over(w)
    if p.kind == "concat":
        return F.array_join(F.collect_list(p.expr).over(_frame(w, p.inclusive)), "")
    fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[p.kind]
    return fn(p.expr).over(_frame(w, p.inclusive))


def _block_summary(p: Prefix, w) -> Column:
    """The measure over all rows of a block, seen from its last row."""
    if p.kind == "prev":
        return F.struct(p.expr.alias("v"))
    if p.kind == "concat":
        return F.array_join(F.collect_list(p.expr).over(w), "")
    fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[p.kind]
    return fn(p.expr).over(w)


def _carry(p: Prefix, c: Column, w) -> Column:
    if p.kind == "prev":
        return F.lag(c).over(w)
    if p.kind == "concat":
        return F.array_join(F.collect_list(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), "")
    fn = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[p.kind]
    return fn(c).over(w.rowsBetween(Window.unboundedPreceding, -1))


def _combine(p: Prefix, carry: Column, inner: Column) -> Column:
    if p.kind == "prev":
        return F.coalesce(inner, carry)
    if p.kind == "concat":
        return F.concat(F.coalesce(carry, F.lit("")), inner)
    if p.kind == "count":
        return F.coalesce(carry, F.lit(0)) + inner
    if p.kind == "sum":
        return (
            F.when(carry.isNull(), inner)
            .when(inner.isNull(), carry)
            .otherwise(carry + inner)
        )
    if p.kind == "min":
        return F.least(carry, inner)
    return F.greatest(carry, inner)


def _unwrap(p: Prefix, c: Column) -> Column:
    return c.getField("v") if p.kind == "prev" else c


def keyed_prefix(
    df: DataFrame,
    key: list[str],
    order: str,
    measures: dict[str, Prefix],
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """Add one column per measure: its running value per ``key`` in ``order``.

    ``key`` may be empty for a running measure over the whole table. ``order``
    must be unique within a key (across the table when ``key`` is empty).
    """
    if plan is None:
        cores = df.sparkSession.sparkContext.defaultParallelism
        plan = plan_blocks(df, order, rows_per_block, 1 if key else cores * BLOCKS_PER_CORE)
    # Keys as columns that are never null: the join and the windows then ask for
    # the same partitioning, and the table is shuffled once. Rows with a null
    # order come first and have a block of their own.
    types = dict(df.dtypes)
    own = {_BLOCK: F.coalesce(plan.block_of(F.col(order)), F.lit(-1))}
    for i, k in enumerate(key):
        own[f"__n{i}"] = F.isnull(k)
        own[f"__k{i}"] = F.coalesce(F.col(k), F.lit("0").cast(types[k]))
    keys = [c for c in own if c != _BLOCK]
    blocked = df.withColumns(own).repartition(*keys, _BLOCK)
    bw = Window.partitionBy(*keys, _BLOCK).orderBy(order)
    whole = bw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Spark shuffles once for both uses of the blocks if they read the same
    # columns, so the filter for a block's last row looks at all of them.
    hashed = [c for c in df.columns if "map<" not in types[c] and "variant" not in types[c]]
    summary = blocked.select(
        "*", F.lead(F.lit(True)).over(bw).isNull().alias("__last"),
        *[_block_summary(p, whole).alias(f"__s_{name}") for name, p in measures.items()],
    ).where(F.col("__last") & (F.xxhash64(*hashed) >= F.lit(-(2**63))))
    sw = Window.partitionBy(*keys).orderBy(_BLOCK)
    carries = summary.select(
        *own, *[_carry(p, F.col(f"__s_{name}"), sw).alias(f"__c_{name}") for name, p in measures.items()],
    )
    if not key and plan.blocks <= MAX_BROADCAST_CARRIES:
        # One row per block: the block count is known from the plan, so the
        # carry table has a proven size and is broadcast.
        carries = F.broadcast(carries)
    # The window's order serves the join too, so the rows are sorted once.
    inner = blocked.select("*", *[_window_measure(p, bw).alias(f"__i_{name}") for name, p in measures.items()])
    return inner.join(carries, [*keys, _BLOCK]).select(
        *[c for c in df.columns if c not in measures],
        *[
            _unwrap(p, _combine(p, F.col(f"__c_{name}"), F.col(f"__i_{name}"))).alias(name)
            for name, p in measures.items()
        ],
    )


def keyed_ordinal(
    df: DataFrame,
    key: list[str],
    order: str,
    name: str = "ordinal",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order``."""
    return keyed_prefix(df, key, order, {name: Prefix("count", F.lit(1))}, rows_per_block)
