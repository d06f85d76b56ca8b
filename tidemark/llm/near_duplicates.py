"""Near-duplicate detection with SetSketch registers.

A document is its set of five-word shingles. The sketch of a set keeps, for
each of ``REGISTERS`` hash functions, the smallest exponential value of its
elements on a logarithmic scale. The sketch of a union is the larger of two
registers, and two sets agree in a register about as often as they overlap.

The steps, each a table keyed by a digest of the set, so equal sets are one row:

1. Sketch every document in one pass over its whole text.
2. Cut registers into bands; sets that agree in a band are candidates.
3. Estimate the similarity of candidates from both sketches by maximum
   likelihood and drop those that are clearly below the threshold.
4. Confirm the rest on the full sets.
5. Join confirmed links to components.

A group of thousands of near copies has millions of pairs. So candidates are
first confirmed against one central member of their band only, which joins most
of the group. Then come only pairs that still lie in different components and
have enough shingles that any other candidate has. Large bands are split into
blocks that are compared block against block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import binary_rows, lists, pieces, text_bytes
from tidemark.llm.components import connected_components
from tidemark.llm.words import BETWEEN_SPACES, words_of
from tidemark.session import work_path

SHINGLE = 5
#: 24 bands of 5 registers miss a pair at similarity 0.8 once in 13,000, at 0.85 once in a million.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Base and rate of the registers' logarithmic scale.
_BASE, _RATE = 1.001, 20.0
#: Sets of a band that are compared in one task.
BLOCK = 1000
_MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, 1 << 63, (2, REGISTERS), np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    A text of fewer words than a shingle has one element, all its words.
    """
    words = words_of(*text_bytes(column), BETWEEN_SPACES)
    runs = words.runs(SHINGLE)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:
            short = hashlib.blake2b(words.hashes[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(short, np.uint64)[: b - a])
    return out


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; all sets have elements."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((REGISTERS, len(sets)), np.float64)
    for i, (times, plus) in enumerate(_MULTIPLIERS.T):
        least[i] = np.minimum.reduceat(values * times + plus, starts)
    exponential = -np.log1p(-(least + 1) / 2.0**64 * (1 - 1e-12)) / _RATE
    scale = np.floor(1 - np.log(exponential) / np.log(_BASE))
    return np.clip(scale, 0, 65535).astype(np.uint16).T


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sets from their registers and sizes.

    Of m registers, some are greater in a, some in b, some equal. With u and v
    the shares of the two sizes, their chances are u - vJ, v - uJ and J (for a
    base near 1); the likelihood is greatest at the root of a quadratic.
    """
    m = a.shape[1]
    more, same = (a > b).sum(1), (a == b).sum(1)
    less = m - more - same
    u = n_a / (n_a + n_b)
    v = 1 - u
    linear = u * u * (same + less) + v * v * (same + more)
    root = np.sqrt(np.maximum(linear**2 - 4 * m * same * (u * v) ** 2, 0))
    return np.minimum((linear - root) / (2 * m * u * v), np.minimum(u / v, v / u))


def _row_hashes(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Two hashes that together tell documents apart by id and text."""
    return F.xxhash64(id_col, text_col), F.xxhash64(text_col, F.lit(1), id_col)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n``, the digest ``key`` of the set and its ``registers``, null for an empty set.

    ``h1`` and ``h2`` are the hashes of the row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(piece.column("text"))
            full = [s for s in sets if len(s)]
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            at = np.cumsum([len(s) > 0 for s in sets]) - 1
            registers = binary_rows(registers_of(full)) if full else pa.array([], pa.binary())
            take = pa.array(at, pa.int64(), mask=np.array([len(s) == 0 for s in sets]))
            yield pa.record_batch(
                [
                    *(piece.column(c) for c in ("id", "h1", "h2")), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()), registers.take(take),
                ],
                ["id", "h1", "h2", "n", "key", "registers"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    h1, h2 = _row_hashes(id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), h1.alias("h1"), h2.alias("h2"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, h1 long, h2 long, n long, key binary, registers binary")


def _full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key`` and ``shingles`` of the ``wanted`` sets, each from the document that stands for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(piece.column("text"))
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            values = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                [pa.array(keys, pa.binary()), lists(pa.array(values), np.array([len(s) for s in sets]))], ["key", "shingles"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = wanted.select(F.col("id").alias("_id")).distinct()
    found = texts.join(chosen, F.col("id").eqNullSafe(F.col("_id")), "left_semi").select("text")
    # A document id may repeat with another text, so the digest decides.
    return (
        found.mapInArrow(run, "key binary, shingles array<long>").join(wanted.select("key"), "key", "left_semi")
        .groupBy("key").agg(F.first("shingles").alias("shingles"))
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y")).cast("long")
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")
    )


def _in_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of whole groups from rows sorted by ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(column)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _unshared(sets: DataFrame) -> DataFrame:
    """``no`` and ``alone`` for each set with shingles that no other of the ``sets`` has: how many."""
    return (
        sets.select("no", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("no").alias("no")).where("n = 1")
        .groupBy("no").agg(F.count("*").alias("alone"))
    )


def _close_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of a ``bucket`` in different components that may reach the threshold.

    A pair comes from the first band in which it agrees, so only once. Two
    sets can't share more than the ``common`` shingles of either; a pair is
    left out if that is too few, or if its estimate is more than four standard
    deviations below the threshold.
    """
    goal = percent / 100
    least = goal - 4 * (goal * (1 - goal) / REGISTERS) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _in_groups(batches, "bucket"):
            group = group.combine_chunks()
            bucket, n, common, band, block, root = (
                group[c].to_numpy() for c in ("bucket", "n", "common", "band", "block", "root")
            )
            crossing = group["crossing"].to_numpy()
            registers = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            at, step = np.arange(len(bucket)), 1
            while len(at := at[at + step < len(bucket)]):
                at = at[bucket[at] == bucket[at + step]]
                i = at[(root[at] != root[at + step]) & (~crossing[at] | (block[at] != block[at + step]))]
                j = i + step
                most = np.minimum(common[i], common[j])
                near = 100 * most >= percent * (n[i] + n[j] - most)
                i, j = i[near], j[near]
                if len(i):
                    a, b = registers[i], registers[j]
                    bands = (a == b).reshape(len(i), BANDS, ROWS).all(2)
                    keep = (bands.argmax(1) == band[i]) & (likely_similarity(a, b, n[i], n[j]) >= least)
                    if keep.any():
                        keys = group["key"]
                        yield pa.record_batch(
                            [keys.take(pa.array(k[keep])).combine_chunks() for k in (i, j)], ["a", "b"]
                        )
                step += 1

    return members.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a binary, b binary")


def grouped(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``h1``, ``h2``, ``n``, ``root`` and ``component``.

    ``root`` names the group of a document, null if it has no words.
    ``component`` is the smallest id of the group.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"near-duplicates-{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = written(sketch(docs, id_col, text_col), "sketches")
    classes = written(
        rows.where("key is not null").groupBy("key")
        .agg(F.min("id").alias("id"), F.max("n").alias("n"), F.max("registers").alias("registers"))
        .withColumn("no", F.monotonically_increasing_id()),
        "classes",
    )
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    bands = classes.select("key", band, "registers").select(
        "key", "band", F.expr(f"xxhash64(band, substring(registers, band * {2 * ROWS} + 1, {2 * ROWS}))").alias("bucket")
    )
    crowded = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = written(bands.join(crowded, "bucket"), "members")

    # The most central member of a band is the one with the most company in all its bands.
    company = members.groupBy("key").agg(F.sum("members").alias("company"))
    centres = (
        members.join(company, "key").groupBy("bucket")
        .agg(F.max(F.struct("company", "key")).getField("key").alias("centre"))
    )
    stars = (
        members.join(centres, "bucket").where("key <> centre")
        .select(F.greatest("key", "centre").alias("a"), F.least("key", "centre").alias("b")).distinct()
    )
    sets = written(_full_sets(docs, classes.join(company, "key", "left_semi"), id_col, text_col), "sets")
    sizes = classes.select("key", "n")
    plausible = (
        stars.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
    )
    first = connected_components(_linked(plausible, sets, percent))

    placed = members.join(first.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "root", F.xxhash64(F.coalesce("root", "key"))
    )
    split = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = placed.join(split, "bucket", "left_semi")
    # A copy whose edits are its own shares too little with any other text, and most of a large group is so settled.
    numbered = classes.select("key", "no", "n", "registers").join(unsettled.select("key").distinct(), "key", "left_semi")
    able = (
        numbered.join(_unshared(sets.join(numbered.select("key", "no"), "key")), "no", "left")
        .withColumn("common", F.col("n") - F.coalesce("alone", F.lit(0)))
        .where(100 * F.col("common") >= percent * F.col("n")).select("key", "n", "common", "registers")
    )
    blocks = F.ceil(F.col("members") / BLOCK)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    open_members = (
        unsettled.withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .select("bucket", "band", "key", "root", "block", other)
        .select(
            F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
            "band", "key", "root", "block", (F.col("block") != F.col("other")).alias("crossing"),
        )
        .join(able, "key")
    )
    more = _linked(written(_close_pairs(open_members, percent), "pairs"), sets, percent)
    roots = connected_components(first.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    # A set without links is a group of its own.
    placed = classes.select("key", "id").join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "id", F.coalesce("root", "key").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("id").alias("component"))
    return rows.drop("registers").join(placed.join(smallest, "root").drop("id"), "key", "left").select(
        "id", "h1", "h2", "n", "root", F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets share at least ``percent`` of their
    union. ``component_id`` is the smallest id that links reach, ``kept``
    says that it is the document's own. A document without words is linked
    with nothing. Every row is a document: rows of one id are linked by their
    texts alone. A null id comes after all others; a document that only null
    ids reach has a null component and is kept. Other columns are ignored.
    """
    return grouped(docs, id_col, text_col, percent).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs``, with all their columns, without all but one document of each group.

    The one with the smallest id stays. Documents without words stay. Rows
    that repeat both id and text are one document.
    """
    found = grouped(docs, id_col, text_col, percent)
    groups = found.where("root is not null").groupBy("root").agg(F.min(F.struct(F.isnull("id"), "id", "h1", "h2")).alias("m"))
    stay = groups.select("m.h1", "m.h2").union(found.where("root is null").select("h1", "h2").distinct())
    names = [f"_{i}_{'_'.join(docs.columns)}"[:120] for i in (1, 2)]  # no column of docs has these names
    h1, h2 = _row_hashes(id_col, text_col)
    marked = docs.withColumns({names[0]: h1, names[1]: h2})
    return marked.join(stay.toDF(*names), names, "left_semi").dropDuplicates(names).drop(*names)
