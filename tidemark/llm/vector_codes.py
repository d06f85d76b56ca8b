"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds over all vectors, in whole numbers, so results
don't depend on how the rows are dealt. The nearest entry is searched with a
geometric near-neighbour access tree: a node has a few entries as split
points, the others hang below the nearest one, and each split point knows how
near and how far the entries of every subtree are from it. A part's own
distance to the split points then rules out whole subtrees. Distances are
rounded outwards for that, and squares in whole numbers decide in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path

#: Split points of a node.
SPLITS = 4
#: Sums are passed on in digits of this many bits, so that no sum is too large.
_DIGIT = 40
#: Differences below this have squares that add up to a 64-bit number.
_SMALL = 1 << 27


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``x`` to one entry."""
    return np.square(x - y).sum(1)


def _roots(squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers below and above the square roots."""
    if squares.dtype == object:
        low = np.array([math.isqrt(int(s)) for s in squares], object)
        return low, low + 1
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return np.maximum(root - 1, 0), root + 2


@dataclass
class Node:
    """``near[i][j]`` and ``far[i][j]``: distances from split point i to the entries below split point j."""

    splits: list[int]
    children: list[Node | None]
    near: list[list[int]]
    far: list[list[int]]


def access_tree(entries: np.ndarray, among: list[int] | None = None) -> Node | None:
    """The tree over the rows ``among`` of ``entries``; split points lie far from each other."""
    among = list(range(len(entries))) if among is None else among
    if not among:
        return None
    splits, apart = [among[0]], _squares(entries[among], entries[among[0]])
    columns = [apart]
    while len(splits) < min(SPLITS, len(among)):
        apart = np.where([i in splits for i in among], -1, np.minimum.reduce(columns))
        splits.append(among[int(apart.argmax())])
        columns.append(_squares(entries[among], entries[splits[-1]]))
    owner = np.argmin(np.stack(columns), axis=0)
    below = [[e for e, o in zip(among, owner) if o == j and e not in splits] for j in range(len(splits))]
    near, far = [], []
    for column in columns:
        low, high = _roots(column)
        distance = dict(zip(among, zip(low, high)))
        near.append([min((distance[e][0] for e in b), default=0) for b in below])
        far.append([max((distance[e][1] for e in b), default=0) for b in below])
    return Node(splits, [access_tree(entries, b) for b in below], near, far)


def nearest(tree: Node, entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each part, the first among equals, and the squared distance."""
    choice = np.full(len(parts), len(entries))
    best = np.full(len(parts), 0, parts.dtype)

    def visit(node: Node, rows: np.ndarray) -> None:
        roots = []
        for entry in node.splits:
            d = _squares(parts[rows], entries[entry])
            better = (choice[rows] == len(entries)) | (d < best[rows]) | ((d == best[rows]) & (entry < choice[rows]))
            choice[rows[better]], best[rows[better]] = entry, d[better]
            roots.append(_roots(d))
        for j, child in enumerate(node.children):
            if child is None:
                continue
            reach = _roots(best[rows])[1]
            open_rows = np.ones(len(rows), bool)
            for (low, high), near, far in zip(roots, node.near, node.far):
                open_rows &= ((low - reach <= far[j]) & (high + reach >= near[j])).astype(bool)
            if open_rows.any():
                visit(child, rows[open_rows])

    if len(parts):
        visit(tree, np.arange(len(parts)))
    return choice, best


def _whole(x: np.ndarray, scale: int) -> np.ndarray:
    """``scale`` times each number, rounded down; Python integers where 64 bits might not do."""
    if not x.size or np.abs(x).max() < _SMALL / scale / 2:
        return np.floor(x * scale).astype(np.int64)
    # From 2^53 on every number is whole.
    return np.array([math.floor(v * scale) if abs(v) < 2.0**53 else int(v) * scale for v in x.ravel()], object).reshape(x.shape)


class Codebooks:
    """``entries[p]`` has the entries for part ``p``, one per row."""

    def __init__(self, entries: list[np.ndarray]) -> None:
        self.entries = [
            e.astype(np.int64) if not e.size or max(abs(int(v)) for v in (e.min(), e.max())) < _SMALL // 2 else e.astype(object)
            for e in entries
        ]
        self.trees = [access_tree(e) for e in self.entries]

    def assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of whole numbers the entry of every part, and the squared distances."""
        found = []
        for entries, tree, part in zip(self.entries, self.trees, np.split(x, len(self.entries), axis=1)):
            if entries.dtype != part.dtype:
                entries, part = entries.astype(object), part.astype(object)
            found.append(nearest(tree, entries, part))
        return np.stack([c for c, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def text(self) -> str:
        """All components in order, separated by commas."""
        return ",".join(str(int(v)) for e in self.entries for v in e.ravel())


def _matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), width))
    x[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return _whole(x, scale)


def _digits(total: int) -> list[int]:
    """The digits of a whole number, lowest first; the last one has the sign."""
    out = []
    while not -(1 << _DIGIT) <= total < 1 << _DIGIT:
        out.append(total & ((1 << _DIGIT) - 1))
        total >>= _DIGIT
    return [*out, total]


def _next_round(rows: DataFrame, books: Codebooks, width: int, scale: int) -> Codebooks:
    """Moves each entry to the mean of its parts, rounded down; an entry without parts stays."""
    parts, size = len(books.entries), width // len(books.entries)
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums and, as component -1, counts by part and entry, once for each task."""
        totals: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            x = _matrix(batch.column("vector"), width, scale)
            codes = shared.value.assign(x)[0]
            for p in range(parts):
                block = x[:, p * size : (p + 1) * size]
                for entry in np.unique(codes[:, p]):
                    mine = codes[:, p] == entry
                    for i, v in enumerate([int(mine.sum()), *block[mine].sum(0)], -1):
                        totals[p, int(entry), i] = totals.get((p, int(entry), i), 0) + int(v)
        flat = [(*key, place, digit) for key, total in totals.items() for place, digit in enumerate(_digits(total))]
        columns = zip(*flat) if flat else [[]] * 5
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "component", "place", "digit"])

    # At most one row for each component of an entry and digit reaches the driver.
    summed = (
        rows.mapInArrow(sums, "part long, entry long, component long, place long, digit long")
        .groupBy("part", "entry", "component", "place").agg(F.sum("digit").alias("digit")).collect()
    )
    totals: dict[tuple[int, int, int], int] = {}
    for p, entry, i, place, digit in summed:
        totals[p, entry, i] = totals.get((p, entry, i), 0) + (digit << _DIGIT * place)
    moved = [e.astype(object) for e in books.entries]
    for (p, entry, i), total in totals.items():
        if i >= 0:
            moved[p][entry, i] = total // totals[p, entry, -1]
    return Codebooks(moved)


def compress(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | Column = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> DataFrame:
    """One row per vector: id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components are multiplied by ``scale`` and rounded down. A vector is cut
    into ``parts`` equal pieces; its ``code`` has two hex digits for each, the
    number of the nearest of up to ``entries`` (at most 256) codebook entries.
    ``error`` is the sum of the squared distances, ``label_error`` that of all
    vectors with the same label, null being a label too; both are null where
    no 64-bit number holds them. Entries start as the vectors with the
    smallest ids. The checksum is that of all entries, written as decimal
    numbers with commas.

    Rows go when the vector is null or holds a null or a component that is
    not finite. Shorter vectors count as padded with zeros, as does the last
    part. Rows that repeat an id are vectors of their own; a null id comes
    after all others. Other columns are ignored. The table is read once for
    every round and twice more. Components above 2^14 are handled exactly but
    slowly.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256")
    spark = vectors.sparkSession
    label = F.col(label_col) if isinstance(label_col, str) else label_col
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), label.alias("label")
    ).where(F.coalesce(finite, F.lit(False)))
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // parts) * parts
    only = rows.select("vector")
    start = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    first = _matrix(start["vector"].combine_chunks(), width, scale)
    books = Codebooks(np.split(first, parts, axis=1))
    for _ in range(rounds if len(first) else 0):
        books = _next_round(only, books, width, scale)
    shared = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = shared.value.assign(_matrix(batch.column("vector"), width, scale))
            total = [int(e) for e in errors.sum(1)]
            yield pa.record_batch(
                [
                    batch.column("id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()),
                    pa.array([e if e < 1 << 63 else None for e in total], pa.int64()),
                ],
                ["id", "label", "code", "error"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    path = work_path(spark, "vector-codes")
    rows.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long").write.parquet(path)
    coded = spark.read.parquet(path)
    path = work_path(spark, "label-errors")
    whole = F.when(F.count("*") == F.count("error"), F.sum(F.col("error").cast("decimal(38,0)")))
    coded.groupBy("label").agg(whole.alias("sum")).select(
        F.col("label").alias("_label"), F.expr("try_cast(sum AS long)").alias("label_error")
    ).write.parquet(path)
    # Written, the sums have a known size: few labels go to every task, and a common one of many is split.
    sums = spark.read.parquet(path)
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256")
    )
