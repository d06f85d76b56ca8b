"""Spelling variants: frequent words that are one edit apart.

Two words differ by one inserted, deleted or replaced character when their
common prefix and suffix together reach the length of the longer word less
one. So one of the two covers half of that word, and words only meet others
that begin or end with the same half. Words that meet are compared as blocks:
dense matrices of padded code points, every row of one with every row of the
other. A half that many words share is cut into several blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_path

#: A run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: About so many words form a block.
BLOCK = 512
_STRIP = 128


def letter_runs(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep``, then ``word``: one row for each run of letters, with only A-Z lower-cased.

    A null or empty text has none. Other columns are ignored.
    """
    word = F.col("word")
    found = docs.select(*keep, F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.withColumn("word", F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _UPPER.lower())))


def _aligned(codes: list[np.ndarray], sizes: np.ndarray, fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words as matrices, from the first character on and from the last one back."""
    width = int(sizes.max())
    row, place = np.repeat(np.arange(len(codes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ahead = np.full((width, len(codes)), fill, np.uint32)
    back = ahead.copy()
    ahead[place, row] = back[sizes[row] - 1 - place, row] = np.concatenate(codes)
    return ahead, back


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading places each column of ``a`` shares with each column of ``b``."""
    alive = np.ones((a.shape[1], b.shape[1]), bool)
    count = np.zeros(alive.shape, np.int32)
    for x, y in zip(a, b):
        alive &= x[:, None] == y
        if not alive.any():
            break
        count += alive
    return count


def _near_in_tile(rows: pa.Table) -> pa.Table:
    """For each row with near words in its tile: how many, and the most frequent of them.

    Rows meet if they have the same ``half``, and in a tile of two blocks only
    those of different blocks. A pair that shares both halves counts for the
    prefix alone.
    """
    rows = rows.sort_by("half")
    words, n = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    half, longer, suffix, block, crossing = (
        rows[c].to_numpy() for c in ("half", "longer", "suffix", "block", "crossing")
    )
    codes = [np.frombuffer(w.encode("utf-32-le", "surrogatepass"), np.uint32) for w in words]
    sizes = np.array([len(c) for c in codes])
    # The matrices end in different fillers, so words never share the places after their ends.
    ahead, back = _aligned(codes, sizes, 0xFFFFFFFE)
    other_ahead, other_back = _aligned(codes, sizes, 0xFFFFFFFF)
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    near, best = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for at in range(0, len(words), _STRIP):
        s = slice(at, at + _STRIP)
        # Rows are in the order of their halves, so those that meet the strip lie together.
        t = slice(np.searchsorted(half, half[at]), np.searchsorted(half, half[s][-1], "right"))
        meet = (half[s, None] == half[t]) & (longer[s, None] == longer[t]) & (suffix[s, None] == suffix[t])
        meet &= np.maximum(sizes[s, None], sizes[t]) == longer[s, None]
        meet &= ~crossing[s, None] | (block[s, None] != block[t])
        meet &= np.arange(len(words))[s, None] != np.arange(len(words))[t]
        if not meet.any():
            continue
        start, end = _common(ahead[:, s], other_ahead[:, t]), _common(back[:, s], other_back[:, t])
        covers = longer[s, None] // 2
        meet &= start + end >= longer[s, None] - 1
        meet &= np.where(suffix[s, None], (start < covers) & (end >= covers), start >= covers)
        near[s] = meet.sum(1)
        best[s] = np.where(meet, rank[t], len(rank)).min(1)
    found = np.flatnonzero(near)
    top = order[best[found]]
    return pa.table(
        [pa.array(words[found], pa.string()), pa.array(near[found]), pa.array(words[top], pa.string()), pa.array(n[top])],
        ["word", "n_near", "form", "form_n"],
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of every word with near words.

    ``vocabulary`` has distinct words and how often each occurs, ``n``.
    ``form`` is the most frequent near word, the first by code points among
    equals.
    """
    spark = vocabulary.sparkSession
    size, longer = F.char_length("word"), F.col("longer")
    part = (longer / 2).cast("int")
    halves = vocabulary.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer")).select(
        "word", "n", "longer", F.explode(F.array(F.lit(False), F.lit(True))).alias("suffix")
    ).withColumn(
        "half",
        F.xxhash64("longer", "suffix", F.when(F.col("suffix"), F.right("word", part)).otherwise(F.left("word", part))),
    )
    path = work_path(spark, "word-halves")
    halves.groupBy("half").agg(F.count("*").alias("words")).where("words > 1").write.parquet(path)
    shared = spark.read.parquet(path)
    bins = int((shared.agg(F.sum("words")).first()[0] or 0) // BLOCK + 1)
    blocks = F.ceil(F.col("words") / BLOCK)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    tiles = (
        halves.join(shared, "half").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        # Halves of few words share tiles.
        .withColumn("tile", F.when(F.col("blocks") == 1, F.pmod("half", F.lit(bins))).otherwise(F.xxhash64("half", low, high)))
        .select("tile", "word", "n", "half", "longer", "suffix", "block", (F.col("block") != F.col("other")).alias("crossing"))
    )
    # Tiles are small but take long, so their bytes don't decide how many tasks share them.
    tasks = max(bins // 16, 2 * spark.sparkContext.defaultParallelism)
    found = tiles.repartition(tasks, "tile").groupBy("tile").applyInArrow(_near_in_tile, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _ends(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end.

    Every round doubles how far a word sees, so few rounds are needed.
    """
    spark = links.sparkSession
    now = links.select("word", F.col("form").alias("root"))
    while True:
        path = work_path(spark, "word-roots")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(ahead, "root", "left_semi").isEmpty():
            return now
        now = now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def variants(
    words: DataFrame, word_col: str | Column = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """One row for each distinct word of at least ``min_length`` characters and ``min_count`` occurrences.

    ``words`` has a row for each occurrence; nulls are no words. Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``form`` is
    the most frequent word one edit away if it occurs at least ``ratio`` times
    as often (more than once), else null. ``root`` is the last word reached by
    following forms. Words compare by code points; other columns are ignored.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("ratio and min_length must be at least 2")
    spark, path = words.sparkSession, work_path(words.sparkSession, "vocabulary")
    word = F.col(word_col) if isinstance(word_col, str) else word_col
    # As an aggregate, the length is looked at once for each distinct word, not before every count.
    counted = words.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.max(F.char_length("word")).alias("size"))
    counted.where((F.col("size") >= min_length) & (F.col("n") >= min_count)).select("word", "n").write.parquet(path)
    vocabulary = spark.read.parquet(path)
    path = work_path(spark, "near-words")
    near_words(vocabulary).write.parquet(path)
    near = vocabulary.join(spark.read.parquet(path), "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    near = near.select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n"),
    )
    roots = _ends(near.where("form is not null").select("word", "form"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
