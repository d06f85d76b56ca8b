"""Language identification: naive Bayes over hashed character n-grams.

``fit`` counts the n-grams of a bounded sample of documents per language and
turns them into a matrix of log-probabilities (buckets x languages).
``identify`` sends that matrix to every task, looks up the rows of a text's
n-grams and sums them per text in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import pieces

UNDETERMINED = "und"
_PIECE = 1 << 18


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets by language; the last row is for no n-gram."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray
    max_n: int


def _gram_buckets(texts: list[str], max_n: int, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n, the bucket of the n-gram at every character; and where each text starts.

    An n-gram that would reach into the next text gets the bucket ``buckets``.
    """
    ends = np.cumsum([len(t) for t in texts])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    out, h = [], np.zeros(len(codes), np.uint64)
    for n in range(1, max_n + 1):
        h = (h[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        bucket = np.full(len(codes), buckets, np.int64)
        bucket[: len(h)] = (h >> np.uint64(20)) % np.uint64(buckets)
        for i in range(1, n):
            # Texts without characters can end before the first one.
            at = ends - i
            bucket[at[at >= 0]] = buckets
        out.append(bucket)
    return out, np.concatenate([[0], ends[:-1]]).astype(np.int64)


def _lowered(column: pa.Array) -> list[str]:
    return [(t or "").lower() for t in column.to_pylist()]


def fit(
    docs: DataFrame,
    learnable: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 4000,
    max_n: int = 3,
    buckets: int = 1 << 15,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Learn from whole texts of about ``docs_per_language`` documents of each language.

    Only rows that meet ``learnable`` and have a language and a text count.
    The sample goes by a hash of the id, so refits agree. Without any such
    row the model knows no language.
    """
    known = docs.where(learnable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("pick")
    )
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((buckets + 1, 0), np.float32), max_n)
    shares = known.sparkSession.createDataFrame(
        [(lang, min(1.0, docs_per_language / n)) for lang, n in sizes.items()], "lang string, share double"
    )
    sample = known.join(F.broadcast(shares), "lang").where(F.pmod("pick", F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for piece in pieces(batches, "text", _PIECE):
            texts = _lowered(piece.column("text"))
            if not any(texts):
                continue
            grams, _ = _gram_buckets(texts, max_n, buckets)
            row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            langs = np.array(piece.column("lang").to_pylist(), object)
            for lang in set(langs):
                mine = (langs == lang)[row]
                total = totals.setdefault(lang, np.zeros(buckets + 1, np.int64))
                for g in grams:
                    total += np.bincount(g[mine], minlength=buckets + 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total[:buckets])
            yield pa.record_batch(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"]
            )

    counts = np.full((buckets, len(languages)), smoothing)
    summed = (
        sample.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    column = {lang: i for i, lang in enumerate(languages)}
    at = np.array([column[x] for x in summed["lang"].to_pylist()], np.int64)
    counts[summed["bucket"].to_numpy(), at] += summed["n"].to_numpy()
    log_prob = np.zeros((buckets + 1, len(languages)), np.float32)
    log_prob[:buckets] = np.log(counts / counts.sum(0))
    n = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(n / n.sum()), log_prob, max_n)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep``, then ``lang_pred`` and ``score`` for every row.

    ``score`` is the probability that the model gives its choice. A null text,
    a text without a letter (numerals such as ½ are none), and any text under a model that knows no language
    are ``und`` with score 0. Equal probabilities go to the first language by
    name. Other columns are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for piece in pieces(batches, "_text", _PIECE):
            texts = _lowered(piece.column("_text"))
            known = np.array([bool(m.languages) and any(map(str.isalpha, t)) for t in texts])
            choice = np.full(len(texts), len(m.languages))
            top = np.zeros(len(texts))
            if known.any():
                grams, starts = _gram_buckets([t for t, k in zip(texts, known) if k], m.max_n, len(m.log_prob) - 1)
                total = m.log_prior + sum(np.add.reduceat(m.log_prob[g], starts, axis=0, dtype=np.float64) for g in grams)
                odds = np.exp(total - total.max(1, keepdims=True))
                choice[known] = odds.argmax(1)
                top[known] = 1 / odds.sum(1)
            yield pa.record_batch(
                [*(piece.column(c) for c in keep), pa.array(names[choice], pa.string()), pa.array(top)],
                [*keep, "lang_pred", "score"],
            )

    kept = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_text")
    return kept.mapInArrow(score, f"{schema}, lang_pred string, score double".lstrip(", "))
