"""Toxicity: a factorization machine over hashed terms.

A linear score adds up what each term says alone. The factors also learn what
pairs of terms say together, such as an insult beside the name of a group.
Terms are words and word beginnings, so a form of an insult that no labelled
text has still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tidemark.llm import text_classifier
from tidemark.llm.factorization import Machine

INPUTS = text_classifier.Inputs(bits=17, stems=(4, 6))


def fit(docs: DataFrame, labels: DataFrame, learnable: Column, label_col: str = "toxic", **bounds) -> Machine:
    """Learn from labelled documents; see ``text_classifier.fit`` for the sample and odd rows."""
    return text_classifier.fit(docs, labels, label_col, INPUTS, learnable, **bounds)


def score(docs: DataFrame, machine: Machine, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that a text is toxic."""
    return text_classifier.score(docs, machine, INPUTS, text_col, keep)
