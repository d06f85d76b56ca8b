"""Spelling variants, near-duplicate vectors and vector codes against plain versions."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import embedding_duplicates, queries, small_world, spelling, vector_codes


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_plain_comparison(spark, monkeypatch, prose):
    monkeypatch.setattr(spelling, "BLOCK", 8)  # many blocks for one half
    rng = np.random.default_rng(2)
    counts = {"straße": 90, "strasse": 9, "strase": 2, "aabbaa": 40, "aabaa": 8, "aabbaaa": 200, "ÀÀÀÀÀ": 7, "ààààà": 7}
    for word in ["monitor", "terminal", "ааааааа", "longer" * 40, *("common" + x for x in prose(30).split())]:
        counts[word] = 300
        for _ in range(12):
            at, kind, letter = rng.integers(len(word)), rng.integers(3), "etz"[rng.integers(3)]
            counts.setdefault(word[:at] + letter * int(kind > 0) + word[at + int(kind < 2) :], int(rng.integers(1, 80)))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), (" ",)]
    words = spark.createDataFrame(rows, "word string").withColumn("n", F.lit("clash")).repartition(5)
    got = {r["word"]: tuple(r)[1:] for r in spelling.variants(words, min_length=5, min_count=3).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    form = {w: min(x, key=lambda v: (-known[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if known[f] >= 5 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert got == want and any(root(w) != f for w, f in form.items())
    assert spelling.variants(words.limit(0)).count() == 0


def test_letter_runs(spark, odd_documents):
    docs = spark.createDataFrame([(1, "Éa ÀB3c×d-Ж\u212a"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs, keep=("doc_id",)).collect()] == [(1, w) for w in ("Éa", "Àb", "c×d")]
    assert spelling.variants(spelling.letter_runs(odd_documents), min_length=4).count() == 1


def plain_components(linked, ids):
    """The smallest id that links reach."""
    best = np.array(ids)
    while True:
        now = np.where(linked | np.eye(len(ids), dtype=bool), best, best.max()).min(1)
        if (now == best).all():
            return now
        best = now


def test_near_duplicate_vectors_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "SHARD_ROWS", 200)  # several shards
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (60, 12))
    x = [c + rng.normal(0, 0.12, 12) for c in centres for _ in range(6)]  # groups around the threshold
    x += [centres[0] * 3 + rng.normal(0, 0.05, 12) for _ in range(150)] + [centres[1]] * 200  # two large groups
    x += [centres[1] * 1e200, centres[2] * 1e-200, -centres[2]]
    order = rng.permutation(len(x))
    x = np.array(x)[order]
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(5000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame([*rows, (None, x[0].tolist(), None)], "vec_id long, embedding array<double>, n string")
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    want = {i: (int(n), int(c), i == c) for i, (n, c) in enumerate(zip(linked.sum(1), plain_components(linked, range(len(x)))))}
    want |= {5000 + i: (0, 5000 + i, True) for i in range(len(odd))} | {None: (0, None, True)}
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_duplicates.near_duplicates(df).collect()}
    assert got == want
    assert embedding_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_graph_finds_nearest_vectors():
    rng = np.random.default_rng(6)
    x = rng.normal(0, 1, (3000, 16)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = small_world.build(x).search(x[:300], 64)
    best = np.argsort(-(x[:300] @ x.T), axis=1)[:, :10]
    assert np.mean([len(set(f) & set(b)) / 10 for f, b in zip(found, best)]) > 0.95
    assert small_world.build(x[:1]).search(x[:2], 4).tolist() == [[0, -1, -1, -1]] * 2


def plain_codes(rows, parts, entries):
    """Codes, errors, sums by label and checksum, in Python integers."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    whole = [[int(math.floor(v * 4096)) if abs(v) < 2**53 else int(v) * 4096 for v in r[1]] for r in rows]
    size = len(whole[0]) // parts
    cut = [[w[p * size : (p + 1) * size] for w in whole] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(6):
        for c, book in zip(cut, books):
            mine = defaultdict(list)
            for x in c:
                mine[nearest(x, book)[1]].append(x)
            for i, xs in mine.items():
                book[i] = [sum(v) // len(xs) for v in zip(*xs)]
    best = [[nearest(x, book) for x in c] for c, book in zip(cut, books)]
    errors = [sum(b[i][0] for b in best) for i in range(len(rows))]
    sums = Counter()
    for r, e in zip(rows, errors):
        sums[r[2]] += e
    sha = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()
    fits = [e if e < 2**63 else None for e in errors]
    return [
        (r[0], "".join(f"{b[i][1]:02x}" for b in best), fits[i], sums[r[2]] if sums[r[2]] < 2**63 else None, sha)
        for i, r in enumerate(rows)
    ]


@pytest.mark.parametrize("large", [[], [3e4, 1e8], [1e300, -1e18]])
def test_codes_equal_plain_version(spark, large):
    rng = np.random.default_rng(8)
    rows = [(i, np.round(rng.normal(0, 1, 12), 2).tolist(), [None, "a", "b"][i % 3]) for i in range(150)]
    rows += [(500 + i, rows[3][1], "a") for i in range(40)] + [(1000 + i, [v] * 12, "large") for i, v in enumerate(large)]
    rows += [(None, rows[5][1], None), rows[7]]
    odd = [(9, None, "a"), (9, [1.0, None], "a"), (9, [float("nan")] * 12, "a"), (9, [float("-inf")] * 12, "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").withColumn("code", F.lit(1))
    got = vector_codes.compress(df.repartition(7), parts=4, entries=9).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_codes(rows, 4, 9)))


def test_codes_of_few_vectors(spark):
    df = spark.createDataFrame([(2, [1.0, 2.0, 3.0], 1), (1, [0.5], None)], "vec_id long, embedding array<float>, label int")
    got = sorted(map(tuple, vector_codes.compress(df, parts=2).select("vec_id", "code", "error").collect()))
    assert got == [(1, "0000", 0), (2, "0101", 0)]
    assert vector_codes.compress(df.limit(0)).count() == 0


def _folder(tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_numerals_are_no_letters(spark, tmp_path):
    docs = [(i, "the cat and the dog", "en") for i in range(20)] + [(100, "½ ² ٣", "en"), (101, "ª", "en")]
    base = _folder(tmp_path, documents=spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in queries.document_languages(spark, base).collect()}
    assert found[100] == "und" and found[101] == found[0] == "en"


def test_scores_of_large_components(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (1, [1e8, 0.0]), (2, [2e7, 0.0]), (3, [1e12, 1.0]), (50, [1e7 + 1 / 256, 1e7])]
    base = _folder(tmp_path, embeddings=spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = {i: [math.floor(x * 256) for x in v] for i, v in rows}
    want = []
    for q in (0, 50):
        scores = [(-min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1), i) for i, v in whole.items() if i != q]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores), 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, base).collect())) == want


@pytest.mark.parametrize("job", [queries.toxic_documents, queries.document_quality])
def test_classifier_jobs_with_clashing_columns(spark, tmp_path, job):
    docs = spark.createDataFrame([(i, f"word{i % 2} some text", 10, "x", "y") for i in range(60)],
                                 "doc_id long, text string, n_chars long, held_out string, _text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    rows = job(spark, _folder(tmp_path, documents=docs, labels=labels)).collect()
    threshold = 0.5 if job is queries.toxic_documents else 0.3
    assert len(rows) == 60 and all(r["predicted"] == (r["score"] >= threshold) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
