"""Near-duplicate vectors by cosine, found with small-world graphs.

Equal vectors are one entry. Entries are dealt to shards by a hash, and every
shard gets a graph. Each pair of shards is searched once: all entries of the
one walk the graph of the other, and what they find is confirmed in double
precision. The width of the search beam is set by an audit of each graph
against plain comparison. A beam that fills up with links is widened to the
whole shard, so large groups lose none.

Links stay in the task that finds them. It passes on only how many links each
entry has and one edge for each entry of a linked group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import small_world
from tidemark.llm.columns import binary_rows
from tidemark.llm.components import connected_components
from tidemark.session import work_path

#: Entries of a shard.
SHARD_ROWS = 16_384
#: Beams are widened until an audit of this many entries finds this share of their links.
AUDITED, RECALL = 512, 0.99
_BEAM = 16
_STRIP = 512
#: Vectors with more than one in so many rows are joined apart from the others; there are fewer than that.
_COMMON = 1000


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _links(x: np.ndarray, graph: small_world.Graph, y: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``x`` and ``y``, the entries of ``graph``, whose cosine is at least ``least``."""
    norm_x, norm_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    for at in range(0, len(x), _STRIP):
        part = slice(at, at + _STRIP)
        found = graph.search((x[part] / norm_x[part, None]).astype(np.float32), beam)
        i, place = np.nonzero(found >= 0)
        j = found[i, place]
        i = i + at
        near = np.einsum("ij,ij->i", x[i], y[j]) / (norm_x[i] * norm_y[j]) >= least
        i, j = i[near], j[near]
        crowded = np.flatnonzero(np.bincount(i - at, minlength=len(found)) >= beam // 2) + at
        if len(crowded):
            apart = ~np.isin(i, crowded)
            all_i, all_j = np.nonzero(x[crowded] @ y.T / (norm_x[crowded, None] * norm_y) >= least)
            i, j = np.concatenate([i[apart], crowded[all_i]]), np.concatenate([j[apart], all_j])
        yield i, j


def _audited_beam(graph: small_world.Graph, y: np.ndarray, least: float) -> int:
    """The narrowest beam that finds enough links of a sample; at most the whole shard."""
    step = max(len(y) // AUDITED, 1)
    x = y[::step]
    norm = np.linalg.norm(y, axis=1)
    want = np.count_nonzero(x @ y.T / (norm[::step, None] * norm) >= least)
    beam = _BEAM
    while beam < len(y) and sum(len(i) for i, _ in _links(x, graph, y, least, beam)) < RECALL * want:
        beam *= 2
    return min(beam, len(y))


def _united(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of ``parent`` that the pairs connect, under the smallest node."""
    while len(a):
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        a, b = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_pairs = a != b
        a, b = a[open_pairs], b[open_pairs]
        np.minimum.at(parent, b, a)


def _class_links(classes: DataFrame, n_shards: int, width: int, least: float) -> DataFrame:
    """``no``, ``links`` and ``root`` for entries with links, once for each pair of shards that has some.

    ``links`` counts linked rows; ``root`` is a linked entry, the same for all that one task joins.
    """
    spark = classes.sparkSession

    def index(rows: pa.Table) -> pa.Table:
        order = np.random.default_rng(1).permutation(rows.num_rows)
        rows = rows.sort_by("no").take(pa.array(order))
        y = _numbers(rows["vector"], np.float64, width)
        graph = small_world.build(y / np.linalg.norm(y, axis=1)[:, None])
        layers = b"".join(layer.astype(np.int32).tobytes() for layer in graph.layers)
        sizes = np.array([len(layer) for layer in graph.layers], np.int64).tobytes()
        values = [
            rows["shard"][0].as_py(), rows["no"].to_numpy().tobytes(), rows["n"].to_numpy().tobytes(), y.tobytes(),
            sizes, layers, _audited_beam(graph, y, least),
        ]
        return pa.table([pa.array([v]) for v in values], ["shard", "no", "n", "vectors", "sizes", "layers", "beam"])

    path = work_path(spark, "vector-graphs")
    shards = classes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(n_shards)))
    shards.repartition(n_shards, "shard").groupBy("shard").applyInArrow(
        index, "shard long, no binary, n binary, vectors binary, sizes binary, layers binary, beam long"
    ).write.parquet(path)
    indexed = spark.read.parquet(path)
    asking = indexed.select(
        "shard", F.explode(F.sequence(F.col("shard"), F.lit(n_shards - 1).cast("long"))).alias("asked"), "no", "n", "vectors"
    )
    asked = indexed.withColumnRenamed("shard", "asked").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("asked"))))

    def match(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["no", "links", "root"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        (no_x, n_x, x), (no_y, n_y, y) = (
            (_numbers(t["no"], np.int64, 1)[:, 0], _numbers(t["n"], np.int64, 1)[:, 0], _numbers(t["vectors"], np.float64, width))
            for t in (left, right)
        )
        sizes = _numbers(right["sizes"], np.int64, 1)[:, 0]
        layers = np.split(_numbers(right["layers"], np.int32, small_world.DEGREE).astype(np.int64), np.cumsum(sizes)[:-1])
        graph = small_world.Graph((y / np.linalg.norm(y, axis=1)[:, None]).astype(np.float32), layers)
        same = left["shard"][0].as_py() == right["asked"][0].as_py()
        # Within one shard both sides are the same entries, and either may find the other.
        shift = 0 if same else len(x)
        no, links = np.concatenate([no_x, no_y[len(no_y) if same else 0 :]]), np.zeros(len(x) + (0 if same else len(y)), np.int64)
        parent = np.arange(len(no))
        held = []
        for i, j in _links(x, graph, y, least, right["beam"][0].as_py()):
            _united(parent, i, j + shift)
            if same:
                i, j = np.minimum(i, j)[i != j], np.maximum(i, j)[i != j]
                held.append(np.unique(i * len(x) + j))
            else:
                np.add.at(links, i, n_y[j])
                np.add.at(links, j + shift, n_x[i])
        if held:
            i, j = np.divmod(np.unique(np.concatenate(held)), len(x))
            np.add.at(links, i, n_x[j])
            np.add.at(links, j, n_x[i])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        some = np.flatnonzero(links)
        return pa.table([pa.array(no[some]), pa.array(links[some]), pa.array(no[parent[some]])], names)

    keys = ("shard", "asked")
    return asking.repartition(n_shards * (n_shards + 1) // 2, *keys).groupBy(*keys).cogroup(
        asked.repartition(n_shards * (n_shards + 1) // 2, *keys).groupBy(*keys)
    ).applyInArrow(match, "no long, links long, root long")


def near_duplicates(
    vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine is at least ``least``, which is
    positive; equal vectors always are. ``n_links`` counts the other rows that
    a row is linked with, ``component_id`` is the smallest id that links
    reach, and ``kept`` says that it is the row's own. A vector that is null,
    all zero, or holds a null or a component that is not finite is linked with
    nothing, and neither is a row with a null id, whose component is null.
    Shorter vectors count as padded with zeros. Rows that repeat an id are
    vectors of their own. Other columns are ignored.
    """
    if not 0 < least <= 1:
        raise ValueError("least must lie above 0 and not above 1")
    spark = vectors.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    width = max(given.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            x = np.zeros((len(column), width))
            x[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
            usable = np.isfinite(x).all(1) & x.any(1) & batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            x[~usable] = 0
            # A power of two changes no cosine and keeps squares in range; adding 0 makes -0 equal to 0.
            x = np.ldexp(x, -np.frexp(np.abs(x).max(1))[1][:, None]) + 0.0
            packed = binary_rows(x).take(pa.array(np.arange(len(x)), mask=~usable))
            yield pa.record_batch([batch.column("id"), packed], ["id", "vector"])

    kind = given.schema["id"].dataType.simpleString()
    rows = written(given.mapInArrow(prepare, f"id {kind}, vector binary"), "vectors")
    classes = written(
        rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .withColumn("no", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    total, distinct = classes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_shards = -(-distinct // SHARD_ROWS) or 1
    found = written(_class_links(classes.select("no", "n", "vector"), n_shards, width, least), "vector-links")
    roots = connected_components(found.select(F.col("no").alias("a"), F.col("root").alias("b")))
    placed = classes.join(roots.withColumnRenamed("node", "no"), "no", "left").withColumn("root", F.coalesce("root", "no"))
    linked = found.groupBy("no").agg(F.sum("links").alias("links"))
    smallest = placed.groupBy("root").agg(F.min("id").alias("component"))
    results = written(
        placed.join(smallest, "root").join(linked, "no", "left").select(
            "vector", "n", "component", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links")
        ),
        "vector-components",
    )
    # A vector that many rows share would be one key of the join; such vectors are few, so they go to every task.
    common = F.col("n") * _COMMON > total
    often = F.broadcast(results.where(common).select("vector", F.struct("component", "links").alias("often")))
    seldom = results.where(~common).select("vector", F.struct("component", "links").alias("seldom"))
    marked = rows.join(often, "vector", "left")
    parts = [
        marked.where("often is not null or vector is null").select("id", F.col("often").alias("of")),
        marked.where("often is null and vector is not null").join(seldom, "vector").select("id", F.col("seldom").alias("of")),
    ]
    whole = parts[0].unionByName(parts[1])
    component = F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("of.component"))
    return whole.select(
        F.col("id").alias(id_col), F.coalesce("of.links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )
