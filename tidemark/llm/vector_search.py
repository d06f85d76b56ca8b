"""Exact top-k search by inner product with cover trees over queries and data.

Vectors are dealt to cells around pivots. Two bounds leave cells out: the
scores of a query with the pivots give a floor for its k-th best score, and a
cell's radius gives a ceiling for what it can hold. Each remaining pair of
query group and cell is searched with two cover trees at once: a pair of nodes
is skipped when the centres and covering radii show that no query of the one
can beat its k-th best score with a vector of the other.

Components and scores are 64-bit integers. Bounds are computed in double
precision with room for its error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.columns import binary_rows
from tidemark.session import work_path

#: A ball's children have radii smaller by this factor.
_SHRINK = 1.3
_LEAF = 64
#: At most so many pivots, whatever the number of vectors.
MAX_PIVOTS = 1024
#: About so many vectors of a cell, and so many queries, meet in one task.
CELL_ROWS, QUERY_ROWS = 4096, 8192
#: Stands for no score.
_NONE = np.iinfo(np.int64).min
#: Room for rounding, as a share of the product of two norms.
_SLACK = 1e-7


@dataclass
class Ball:
    """A node: all ``points`` lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Ball] = field(default_factory=list)


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - centre).sum(1))


def cover_tree(vectors: np.ndarray) -> Ball:
    """A cover tree of the rows of ``vectors``.

    The children of a ball are centred on points of it that lie more than the
    child radius apart, the first on the ball's own centre. Children of few
    points are pooled in leaves around the parent's centre.
    """
    everything = np.arange(len(vectors))
    apart = _distances(vectors, vectors[0])
    root = Ball(vectors[0], float(apart.max()), everything)
    open_balls = [(root, apart)]
    while open_balls:
        ball, apart = open_balls.pop()
        if len(ball.points) <= _LEAF or not ball.radius:
            continue
        reach = ball.radius / _SHRINK
        left, gap, centre = ball.points, apart, ball.centre
        pooled, pooled_gap = [], []
        while len(left):
            away = _distances(vectors[left], centre) if centre is not ball.centre else gap
            near = away <= reach
            if near.sum() > _LEAF // 4:
                child = Ball(centre, float(away[near].max()), left[near])
                ball.children.append(child)
                open_balls.append((child, away[near]))
            else:
                pooled.append(left[near])
                pooled_gap.append(gap[near])
            left, gap = left[~near], gap[~near]
            if len(left):
                centre = vectors[left[0]]
        if pooled:
            points, gap = np.concatenate(pooled), np.concatenate(pooled_gap)
            order = np.argsort(gap, kind="stable")
            for part in np.split(order, range(_LEAF, len(order), _LEAF)):
                ball.children.append(Ball(ball.centre, float(gap[part].max()), points[part]))
    return root


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; one beyond 64 bits becomes the nearest number above ``_NONE``."""
    most = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
    if most < 2.0**53:
        return (queries.astype(float) @ data.T.astype(float)).astype(np.int64)
    if most < 2.0**62:
        return queries @ data.T
    exact = queries.astype(object) @ data.T.astype(object)
    return np.clip(exact, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def search(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` ids and scores of every query, by falling score and then id.

    Only scores of at least the query's ``floor`` count; the rest are the
    lowest integer. A query never meets its own id.
    """
    best = np.full((len(queries), k), _NONE)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    # No number between 2^62 and the greatest integer is needed as a bar.
    worst = np.clip(np.floor(floor), -(2.0**63), 2.0**62).astype(np.int64)
    pending = [(cover_tree(queries.astype(float)), cover_tree(data.astype(float)))]
    while pending:
        q, d = pending.pop()
        norm_q, norm_d = np.linalg.norm(q.centre), np.linalg.norm(d.centre)
        ceiling = q.centre @ d.centre + q.radius * norm_d + d.radius * norm_q + q.radius * d.radius
        if ceiling + _SLACK * (norm_q + q.radius) * (norm_d + d.radius) + 1e-3 < worst[q.points].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            pending += [(child, d) for child in q.children]
        elif d.children:
            # The last goes first: the most promising child raises the bar for the others.
            pending += [(q, c) for c in sorted(d.children, key=lambda c: q.centre @ c.centre)]
        else:
            scores = _scores(queries[q.points], data[d.points])
            scores[query_ids[q.points][:, None] == data_ids[d.points]] = _NONE
            scores[scores < worst[q.points][:, None]] = _NONE
            rows = np.flatnonzero(scores.max(1) > _NONE)
            if not len(rows):
                continue
            at = q.points[rows]
            s = np.hstack([best[at], scores[rows]])
            i = np.hstack([ids[at], np.broadcast_to(data_ids[d.points], (len(rows), len(d.points)))])
            order = np.lexsort((i, ~s), axis=1)[:, :k]
            best[at], ids[at] = np.take_along_axis(s, order, 1), np.take_along_axis(i, order, 1)
            worst[at] = np.maximum(worst[at], best[at, -1])
    return ids, best


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """For each row that meets ``is_query`` its ``k`` best other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the components times ``scale``, rounded down; equal scores go
    by id. Rows take no part when their id or vector is null or a component
    is null or not finite. Shorter vectors count as padded with zeros. An id
    is never its own result. A repeated query row gives its results once; a
    repeated row is a result as often as it occurs. Other columns are ignored.
    Scaled components are exact up to 2^62 and cut to that beyond; a score that
    no 64-bit number holds becomes the nearest one that does.
    """
    spark = vectors.sparkSession
    usable = F.col("id").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where(usable)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    n_pivots = min(MAX_PIVOTS, -(-count // CELL_ROWS) * 2) or 1

    def integers(batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column("vector")
        sizes = column.value_lengths().to_numpy()
        out = np.zeros((len(column), width), np.int64)
        with np.errstate(over="ignore"):
            out[np.arange(width) < sizes[:, None]] = np.clip(np.floor(column.flatten().to_numpy() * scale), -(2.0**62), 2.0**62)
        return out

    picked = rows.orderBy(F.xxhash64("id", "vector"), "id").limit(n_pivots).select("id", "vector").toArrow()
    pivots = integers(picked.combine_chunks().to_batches()[0]).astype(float) if picked.num_rows else np.zeros((1, width))
    pivot_ids = picked["id"].to_numpy() if picked.num_rows else np.zeros(1, np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = integers(batch)
            x = v.astype(float)
            products = x @ pivots.T
            apart = np.sqrt(np.maximum((x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * products, 0))
            cell = apart.argmin(1)
            products[batch.column("id").to_numpy()[:, None] == pivot_ids] = -np.inf
            floor = np.sort(products, 1)[:, -k] if len(pivots) >= k else np.full(len(v), -np.inf)
            floor = floor - _SLACK * np.linalg.norm(x, axis=1) * np.linalg.norm(pivots, axis=1).max()
            yield pa.record_batch(
                [batch.column("id"), batch.column("is_query"), binary_rows(v), pa.array(cell), pa.array(apart.min(1)), pa.array(floor)],
                ["id", "is_query", "vector", "cell", "apart", "floor"],
            )

    path = work_path(spark, "vectors")
    rows.mapInArrow(
        place, "id long, is_query boolean, vector binary, cell long, apart double, floor double"
    ).write.parquet(path)
    placed = spark.read.parquet(path)
    # One row per pivot at most.
    cells = placed.groupBy("cell").agg(F.max("apart").alias("radius"), F.count("*").alias("n")).toArrow()
    cell_ids, radius = cells["cell"].to_numpy(), cells["radius"].to_numpy()
    salts = -(-cells["n"].to_numpy() // CELL_ROWS)
    queries = placed.where("is_query").dropDuplicates(["id", "vector"])
    groups = -(-queries.count() // QUERY_ROWS) or 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every part of every cell that can hold one of its results."""
        for batch in batches:
            x, floor = _matrix(batch.column("vector"), width).astype(float), batch.column("floor").to_numpy()
            norm, centres = np.linalg.norm(x, axis=1)[:, None], pivots[cell_ids]
            ceiling = x @ centres.T + norm * (radius + _SLACK * (np.linalg.norm(centres, axis=1) + radius))
            row, cell = np.nonzero(ceiling + 1e-3 >= floor[:, None])
            times = salts[cell]
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            taken = batch.take(pa.array(row))
            yield pa.record_batch(
                [taken.column("id"), taken.column("vector"), taken.column("floor"), pa.array(cell_ids[cell]), pa.array(part)],
                ["id", "vector", "floor", "cell", "part"],
            )

    salt = spark.createDataFrame(list(zip(cell_ids.tolist(), salts.tolist())), "cell long, parts long")
    data = (
        placed.join(F.broadcast(salt), "cell").withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.col("parts")))
        .select("id", "vector", "cell", "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    )
    asked = queries.select("id", "vector", "floor").mapInArrow(
        choose, "id long, vector binary, floor double, cell long, part long"
    ).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))

    def match(q: pa.Table, d: pa.Table) -> pa.Table:
        names = ["query_id", "query", "vec_id", "score"]
        if not q.num_rows or not d.num_rows:
            empty = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.table([pa.array([], t) for t in empty], names)
        ids, best = search(
            _matrix(q["vector"], width), q["id"].to_numpy(), q["floor"].to_numpy(),
            _matrix(d["vector"], width), d["id"].to_numpy(), k,
        )
        row, rank = np.nonzero(best > _NONE)
        return pa.table(
            [q["id"].take(pa.array(row)), q["vector"].take(pa.array(row)), pa.array(ids[row, rank]), pa.array(best[row, rank])],
            names,
        )

    keys = ("cell", "part", "group")
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
        match, "query_id long, query binary, vec_id long, score long"
    )
    order = W.partitionBy("query_id", "query").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
