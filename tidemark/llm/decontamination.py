"""Benchmark decontamination by winnowing.

A passage counts as leaked when ``WINDOW`` consecutive words of a benchmark
item occur in a document. Fingerprints find the places to look at: of every
``WINDOW - GRAM + 1`` consecutive k-grams the smallest hash is kept, on both
sides. Two texts that share ``WINDOW`` words share all k-grams in them, and so
the smallest; no shared passage goes unseen. Each fingerprint that a document
and an item have in common is then extended word by word in both directions.

The benchmark goes to all tasks as arrays of a bounded size. A larger
benchmark is cut into several such parts, and the documents pass through them
one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import lists, pieces, text_bytes
from tidemark.llm.words import ALPHANUMERIC, Words, words_of
from tidemark.session import work_path

WINDOW = 10
GRAM = 5
#: Bytes of item text that one part of the benchmark may have (about 5 times that as arrays).
PART_BYTES = 16 << 20
_FILTER_BITS = 22


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams that winnowing keeps for passages of ``window`` words.

    Equal smallest hashes in one window are all kept.
    """
    k = min(GRAM, window)
    span = window - k + 1
    hashes, whole = words.runs(k), words.fitting(window)
    n = len(whole)
    least = hashes[:n].copy()
    for i in range(1, span):
        np.minimum(least, hashes[i : i + n], out=least)
    chosen = np.zeros(len(hashes), bool)
    for i in range(span):
        chosen[i : i + n] |= whole & (hashes[i : i + n] == least)
    at = np.flatnonzero(chosen)
    return at, hashes[at]


@dataclass
class Profile:
    """Sorted fingerprints of the items whose windows have ``window`` words."""

    window: int
    hashes: np.ndarray
    at: np.ndarray
    present: np.ndarray


@dataclass
class Index:
    """Words of a part of the benchmark, the item of each word, and its fingerprints."""

    words: np.ndarray
    item: np.ndarray
    ids: np.ndarray
    profiles: list[Profile]


def build_index(texts: pa.Array, ids: np.ndarray) -> Index:
    """Items of fewer than ``WINDOW`` words are one window of their own length."""
    words = words_of(*text_bytes(texts), ALPHANUMERIC)
    item = np.repeat(np.arange(len(ids)), words.counts)
    profiles = []
    for window in np.unique(np.minimum(words.counts[words.counts > 0], WINDOW)):
        at, hashes = fingerprints(words, int(window))
        long = np.minimum(words.counts, WINDOW)[item[at]] == window
        at, hashes = at[long], hashes[long]
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        profiles.append(Profile(int(window), hashes[order], at[order], present))
    return Index(words.hashes, item, ids, profiles)


def _extended(index: Index, p: Profile, words: np.ndarray, doc: np.ndarray, at: np.ndarray, to: np.ndarray):
    """First word and length of the common run around each pair of equal k-grams, as far as one window reaches."""
    k = min(GRAM, p.window)
    first, size = at.copy(), np.zeros(len(at), np.int64)
    for step in (-1, 1):
        going = np.ones(len(at), bool)
        # The k-gram itself is compared too, so a clash of hashes finds nothing.
        for i in range(1, p.window - k + 1) if step < 0 else range(p.window):
            x, y = at + step * i, to + step * i
            going = going & (x >= 0) & (x < len(words)) & (y >= 0) & (y < len(index.words))
            x, y = np.where(going, x, 0), np.where(going, y, 0)
            going &= (words[x] == index.words[y]) & (doc[x] == doc[at]) & (index.item[y] == index.item[to])
            size += going
            if step < 0:
                first -= going
    return first, size


def leaks(index: Index, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of words shared with an item: first word, length, document and item, by number."""
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    found = []
    for p in index.profiles:
        at, hashes = fingerprints(words, p.window)
        maybe = p.present[hashes >> np.uint64(64 - _FILTER_BITS)]
        at, hashes = at[maybe], hashes[maybe]
        low = np.searchsorted(p.hashes, hashes)
        n = np.searchsorted(p.hashes, hashes, "right") - low
        # A phrase that many items share pairs with each of them, so pairs come in portions.
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(n) >> 18)) + 1):
            m = n[part]
            pair = np.repeat(low[part] - np.cumsum(m) + m, m) + np.arange(m.sum())
            to = p.at[pair]
            first, size = _extended(index, p, words.hashes, doc, np.repeat(at[part], m), to)
            hit = size >= p.window
            found.append((first[hit], size[hit], doc[first[hit]], index.item[to[hit]]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Index]:
    """The benchmark as indexes of bounded size; an item beyond ``PART_BYTES`` is a part of its own."""
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(text_col).alias("text")).where(
        F.length("text") > 0
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // PART_BYTES)
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i).toArrow().sort_by([("id", "ascending")])
        yield build_index(part["text"].combine_chunks(), np.array(part["id"].to_pylist(), object))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words that lie in any shared window, ``items`` has
    the ids of the items concerned as sorted strings. Null texts have no
    words. Items without an id count as leaks but have no entry in ``items``.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    spans = "array<struct<first: long, size: long>>"
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast(spans).alias("spans"), F.array().cast("array<string>").alias("items"),
    )

    def search(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                words = words_of(*text_bytes(piece.column("text")), ALPHANUMERIC)
                hits: dict[int, tuple[list, set]] = {}
                if shared is not None:
                    index = shared.value
                    for a, n, d, item in zip(*(c.tolist() for c in leaks(index, words))):
                        spans_of, items_of = hits.setdefault(d, ([], set()))
                        spans_of.append({"first": a - int(words.first[d]), "size": n})
                        if index.ids[item] is not None:
                            items_of.add(index.ids[item])
                old_spans, old_items = piece.column("spans"), piece.column("items")
                merged = [hits.get(d, ((), ())) for d in range(piece.num_rows)]
                new_spans = [_union([*(old_spans[d].as_py()), *s]) if s else old_spans[d].as_py() for d, (s, _) in enumerate(merged)]
                new_items = [sorted({*old_items[d].as_py(), *i}) if i else old_items[d].as_py() for d, (_, i) in enumerate(merged)]
                columns = {
                    "id": piece.column("id"), "n_words": pa.array(words.counts),
                    "spans": pa.array(new_spans, piece.schema.field("spans").type),
                    "items": pa.array(new_items, piece.schema.field("items").type),
                }
                if not last:
                    columns["text"] = piece.column("text")
                yield pa.record_batch(list(columns.values()), list(columns))

        return run

    schema = f"id {kind}, n_words long, spans {spans}, items array<string>"
    indexes = _parts(benchmark, item_col, item_text_col)
    index = next(indexes, None)
    while True:
        following = next(indexes, None)
        shared = None if index is None else spark.sparkContext.broadcast(index)
        if following is None:
            rows = rows.mapInArrow(search(shared, True), schema)
            break
        path = work_path(spark, "decontamination")
        rows.mapInArrow(search(shared, False), f"{schema}, text string").select(*rows.columns).write.parquet(path)
        shared.destroy()
        rows, index = spark.read.parquet(path), following
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["size"])
    return rows.select(
        F.col("id").alias(id_col), "n_words", hit.alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents, with all their columns, that share no window with any benchmark item."""
    spark, schema, at = docs.sparkSession, docs.schema, docs.columns.index(text_col)

    def clean(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, text_col):
                _, _, doc, _ = leaks(shared.value, words_of(*text_bytes(piece.column(at)), ALPHANUMERIC))
                keep = np.ones(piece.num_rows, bool)
                keep[doc] = False
                yield piece.filter(pa.array(keep))

        return run

    for index in _parts(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(clean(spark.sparkContext.broadcast(index)), schema)
    return docs


def _union(spans: list[dict]) -> list[dict]:
    """Disjoint spans that cover the same words."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["first"]):
        if out and s["first"] <= out[-1]["first"] + out[-1]["size"]:
            out[-1]["size"] = max(out[-1]["size"], s["first"] + s["size"] - out[-1]["first"])
        else:
            out.append(dict(s))
    return out
