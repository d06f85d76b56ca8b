"""Fits a factorization machine on labelled documents and scores all documents with it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import factorization
from tidemark.llm.columns import lists, pieces
from tidemark.llm.text_features import features_of, n_features


@dataclass(frozen=True)
class Inputs:
    """What a classifier looks at: hashed words and word beginnings, structure statistics, numeric columns."""

    bits: int = 16
    stems: tuple[int, ...] = ()
    structure: bool = False
    metadata: tuple[str, ...] = ()

    @property
    def size(self) -> int:
        return n_features(self.bits, len(self.metadata))

    def columns(self, text_col: str, text: str = "_text") -> list[Column]:
        """The text, named ``text``, and the metadata under names that begin with it."""
        return [F.col(text_col).alias(text), *(F.col(c).cast("double").alias(f"{text}{i}") for i, c in enumerate(self.metadata))]

    def of(self, piece: pa.RecordBatch, text: str = "_text") -> tuple[np.ndarray, np.ndarray]:
        metadata = tuple(piece.column(f"{text}{i}") for i in range(len(self.metadata)))
        return features_of(piece.column(text), self.bits, self.structure, metadata, self.stems)


def _free_name(names: Sequence[str]) -> str:
    """A name that none of ``names`` begins with, in either case."""
    name = "_text"
    while any(n.lower().startswith(name) for n in names):
        name = f"_{name}"
    return name


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    inputs: Inputs,
    learnable: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_label: int = 4000,
) -> factorization.Machine:
    """Learn from at most ``per_label`` documents of either label, chosen by a hash of the id.

    ``learnable`` is a condition on the label rows. Labels other than 0 and 1
    and null ids don't count. An id with several labels has the greatest; one
    with several texts, the smallest row. The features of the sample meet on
    the driver, where the fit runs; nothing else does.
    """
    known = (
        labels.where(learnable & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
    )
    picks = [known.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_label) for y in (0, 1)]
    sample = (
        docs.select(F.col(id_col).alias("_id"), F.struct(*inputs.columns(text_col)).alias("_row"))
        .join(F.broadcast(picks[0].union(picks[1])), "_id")
        .groupBy("_id", "_label").agg(F.min("_row").alias("_row"))
        .select("_id", "_label", "_row.*")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "_text"):
            features, counts = inputs.of(piece)
            yield pa.record_batch(
                [piece.column("_id"), piece.column("_label"), lists(pa.array(features.astype(np.int32)), counts)],
                ["id", "label", "features"],
            )

    kind = sample.schema["_id"].dataType.simpleString()
    rows = sample.mapInArrow(extract, f"id {kind}, label double, features array<int>").toArrow().sort_by("id")
    features = rows["features"].combine_chunks()
    return factorization.fit(
        features.flatten().to_numpy(), features.value_lengths().to_numpy(), rows["label"].to_numpy(), inputs.size
    )


def score(
    docs: DataFrame, machine: factorization.Machine, inputs: Inputs, text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The columns ``keep``, then ``score``: the probability of label 1 for every row.

    A null text scores as an empty one. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    text = _free_name(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            p = factorization.probability(shared.value.log_odds(*inputs.of(piece, text)))
            yield pa.record_batch([*(piece.column(c) for c in keep), pa.array(p)], [*keep, "score"])

    kept = docs.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "score double"])
    return docs.select(*keep, *inputs.columns(text_col, text)).mapInArrow(run, schema)


def at_least(
    docs: DataFrame, machine: factorization.Machine, inputs: Inputs, threshold: float, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score reaches ``threshold``.

    A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    names = docs.columns
    text = _free_name(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            keep = factorization.probability(shared.value.log_odds(*inputs.of(piece, text))) >= threshold
            columns = [piece.column(i) for i in range(len(names))]
            yield pa.record_batch(columns, names).filter(pa.array(keep))

    return docs.select("*", *inputs.columns(text_col, text)).mapInArrow(run, docs.schema)
