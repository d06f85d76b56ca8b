"""Text quality: a factorization machine over words, structure and metadata.

Its features are the hashed words of a text, statistics of its structure
(shares of capitals, digits and marks, repeated words, word and line lengths)
and the document's recorded length. Pairs of features are scored in linear
time by the sum-of-squares identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tidemark.llm import text_classifier
from tidemark.llm.factorization import Machine

INPUTS = text_classifier.Inputs(bits=16, structure=True, metadata=("n_chars",))


def fit(docs: DataFrame, labels: DataFrame, learnable: Column, label_col: str = "quality", **bounds) -> Machine:
    """Learn from labelled documents; see ``text_classifier.fit`` for the sample and odd rows."""
    return text_classifier.fit(docs, labels, label_col, INPUTS, learnable, **bounds)


def score(docs: DataFrame, machine: Machine, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that a text is good."""
    return text_classifier.score(docs, machine, INPUTS, text_col, keep)


def keep_good(docs: DataFrame, machine: Machine, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    return text_classifier.at_least(docs, machine, INPUTS, threshold, text_col)
