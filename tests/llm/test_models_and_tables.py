"""Classifiers by held-out accuracy; mixing, archives and vector search against plain versions."""

import base64
import hashlib
import io
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_id, mixing, quality, toxicity, vector_search, warc
from tidemark.session import work_path


def test_languages_of_held_out_texts(spark, odd_documents):
    rnd = random.Random(1)
    parts = {"aa": "the and ing tion er".split(), "bb": "que los ción ado el".split(), "cc": "ung der sch ein ge".split()}
    rows = [(i, " ".join(rnd.choice(p) + rnd.choice(p) for _ in range(30)), lang)
            for i, (lang, p) in enumerate(list(parts.items()) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs, F.col("doc_id") % 4 != 1)
    out = {r["doc_id"]: r for r in language_id.identify(docs, model, keep=("doc_id",)).collect()}
    assert all(out[i]["lang_pred"] == lang and 0 <= out[i]["score"] <= 1 for i, _, lang in rows)
    odd = language_id.identify(odd_documents, model, keep=("doc_id", "text")).collect()
    assert len(odd) == odd_documents.count()
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in odd)
    nothing = language_id.fit(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language_id.identify(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("task", [toxicity, quality])
def test_classifier_on_held_out_texts(spark, prose, odd_documents, task):
    bad = ["wretch", "vermin", "dolt"]
    rows = []
    for i in range(400):
        words = prose(60).split()
        label = int(i % 4 == 0)
        if label:
            words[i % 60] = bad[i // 4 % 3]
        rows.append((i, " ".join(words), 300, label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, y int")
    labels = docs.select("doc_id", "y").union(spark.createDataFrame([(None, 1), (5, None), (7, 9)], "doc_id long, y int"))
    machine = task.fit(docs.drop("y"), labels, F.col("doc_id") % 5 != 0, label_col="y")
    scores = {r["doc_id"]: r["score"] for r in task.score(docs, machine, keep=("doc_id",)).collect()}
    right = [(scores[i] >= 0.5) == (y == 1) for i, _, _, y in rows if i % 5 == 0]
    assert np.mean(right) > 0.95
    odd = task.score(odd_documents.drop("score"), machine, keep=("doc_id",)).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in odd)
    nothing = task.fit(docs.limit(0), labels, F.lit(True), label_col="y")
    assert {r["score"] for r in task.score(docs, nothing).collect()} == {0.5}


def test_toxicity_knows_other_forms_of_a_word(spark, prose):
    """The insults are made up; held-out texts have endings that no learned text has."""
    rows = []
    for i in range(400):
        words, label = prose(60).split(), int(i % 4 == 0)
        if label:
            words[i % 60] = "Wretch" + (f"ful{i}" if i % 5 else f"ish{i}")
        rows.append((i, " ".join(words), label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, machine, keep=("doc_id",)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (y == 1) for i, _, y in rows if i % 5 == 0]) > 0.95


def test_quality_filter_keeps_rows_as_they_are(spark, odd_documents):
    nothing = quality.fit(odd_documents.limit(0), spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert quality.keep_good(odd_documents, nothing, 0.5).exceptAll(odd_documents).count() == 0
    assert quality.keep_good(odd_documents, nothing, 0.51).count() == 0


def plain_targets(sizes):
    """Targets by repeated sharing of what full sources leave over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full = {}
    while True:
        rest = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        targets = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if targets[s] > 3 * sizes[s]]
        if not over:
            return targets | full
        full |= {s: 3 * sizes[s] for s in over}


def test_mix_meets_its_targets(spark, prose, odd_documents):
    rnd = random.Random(2)
    rows = [(i, prose(rnd.randint(0, 40)), rnd.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(300)]
    rows += [(900, prose(2), "B"), (901, None, "empty"), (902, prose(900), "z"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    out = mixing.mix(docs, keep=("source",)).collect()
    sizes, taken = Counter({s: 0 for _, _, s in rows}), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes)
    for r in out:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == sizes[r["source"]] and 0 <= r["taken"] <= 3 * r["size"]
        assert math.isclose(r["target"], want[r["source"]], abs_tol=1e-6)
    assert len(out) == len(rows) and all(abs(taken[s] - t) <= 1 for s, t in want.items())
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs, keep=("source",)).collect()))
    assert mixing.mix(odd_documents).count() == odd_documents.count()
    assert mixing.mix(odd_documents.limit(0)).count() == 0


def test_heavier_documents_come_first(spark):
    rows = [(i, " ".join(["word" if i % 2 else "x"] * 60), "big") for i in range(2000)] + [(9000 + i, "w " * 3000, "a") for i in range(2)]
    out = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = Counter(r["doc_id"] % 2 for r in out.where("doc_id < 9000 and taken % 120 > 0").collect())
    assert taken[1] > 1.1 * taken[0]


def test_archives_round_trip(spark):
    pages = [(3, "http://a.example/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u\r\nv", None), (5, "x", ""), (4, "y", "z" * 300_000),
             (None, "n", "<p>é</p>"), (1, None, "<p>é</p>"), (6, "w", "HTTP\r\n\r\nContent-Length: 7\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("key", F.lit(1)).repartition(3)
    out = warc.read_archives(warc.write_archives(df, work_path(spark, "archives"))).collect()
    first = {"<p>é</p>": 1, "": 2}
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        owner = first.get(html or "", page)
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if page == owner else "revisit", None if page == owner else owner))
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, want))
    none = warc.write_archives(df.limit(0), work_path(spark, "archives"))
    assert warc.read_archives(none).count() == 0


def test_a_common_page_spreads_over_all_tasks(spark, plain_shuffles):
    pages = spark.range(3000).select(
        F.col("id").alias("page_id"), F.lit("u").alias("url"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("html")
    )
    archives = warc.write_archives(pages, work_path(spark, "archives"))
    sizes = [r["n_records"] for r in archives.collect()]
    assert sum(sizes) == 3000 and max(sizes) < 1.5 * 3000 / 8
    revisits = warc.read_archives(archives).where("record_type = 'revisit'")
    assert revisits.count() == revisits.where("refers_to = 0").count() == 999


def test_reader_rejects_damaged_records():
    whole = warc.record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    assert [r.block[-7:] for r in warc.read_records(io.BytesIO(whole * 2))] == [b"payload"] * 2
    for broken in (whole[:-9], b"plain text", whole[:20] + b"\0\0" + whole[22:]):
        with pytest.raises((ValueError, Exception)):
            list(warc.read_records(io.BytesIO(broken)))


def test_top_k_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_ROWS", 100)  # many cells, parts and groups
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (6, 12))
    vectors = [(i, (centres[i % 6] + rng.normal(0, 0.2, 12)).tolist()) for i in range(500)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(150)]  # one common vector, so ties
    odd = [(2000, None), (2050, [1.0, None]), (2100, [float("nan")] * 12), (2150, [float("inf")] * 12), (2200, []), (None, [1.0] * 12)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("cell", F.lit("clash"))
    ids = np.array([i for i, _ in vectors] + [2200])
    m = np.floor(np.array([v for _, v in vectors] + [[0.0] * 12]) * 256)
    want = []
    for i, x in zip(ids, m):
        if i % 10 == 0:
            s = np.where(ids == i, -np.inf, m @ x)
            want += [(i, k + 1, ids[j], int(s[j])) for k, j in enumerate(np.lexsort((ids, -s))[:5])]
    got = vector_search.top_k(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    few = vector_search.top_k(df.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert vector_search.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
