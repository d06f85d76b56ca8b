"""Processors over two inputs, and audits of many sources, against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from streams import write_files
from tidemark.operators.lateness import source_lag_audit
from tidemark.plans import user_functions as uf
from tidemark.operators.udfs import keyed_process
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import jobs as J
from tidemark.streaming.io import await_done, read_batches

DAY = 86_400_000


def _transactions(n=400):
    """Made-up purchases and refunds of three accounts, some with a clock that falls back."""
    rnd, t, rows = random.Random(4), DAY, []
    for i in range(n):
        t += rnd.randint(0, DAY // 8)
        amount = float(rnd.randint(1, 50)) * rnd.choice([1, 1, -1])
        rows.append((i + 1, rnd.choice([1, 1, 1, 2, 3]), t - rnd.choice([0, 0, 0, DAY]), rnd.choice([amount, amount, amount, None])))
    return rows


def plain_matches(rows):
    """Every refund with the latest open purchase of at least its amount."""
    out, purchases, clock = [], [], {}
    for txn, account, ts, amount in rows:
        if not amount:
            continue
        now = clock[account] = max(clock.get(account, ts), ts)
        purchases = [p for p in purchases if p[1] != account or p[2] + DAY > ts]
        if amount > 0:
            purchases.append((txn, account, ts, amount))
        else:
            fit = [p for p in purchases if p[1] == account and p[3] >= -amount]
            best = max(fit, default=None)
            purchases = [p for p in purchases if p != best]
            out.append((account, txn, -amount, best and best[0]))
    return sorted(out)


def test_refunds_find_their_purchases(spark):
    rows = _transactions()
    df = spark.createDataFrame(rows, SCHEMAS["transactions"]).repartition(5)
    purchases, refunds = uf.purchases_and_refunds(df)
    got = keyed_process(purchases, "account_id", "txn_id", "ts_ms", uf.RefundMatcher, uf.REFUND_SCHEMA, refunds)
    want = plain_matches(rows)
    assert sorted(map(tuple, got.collect())) == want and {w[3] is None for w in want} == {True, False}
    none = df.limit(0)
    assert keyed_process(none, "account_id", "txn_id", "ts_ms", uf.RefundMatcher, uf.REFUND_SCHEMA, none).count() == 0


@pytest.mark.parametrize("sizes", [(1000, 1000), (60, 25), (90, 9)])
def test_streams_of_purchases_and_refunds_equal_the_table_form(spark, tmp_path, sizes):
    rows = _transactions()
    end = (10_000, 9, 0, None)  # lets both streams pass the last row
    paths = []
    for name, per_file, some in (("p", sizes[0], [r for r in rows if (r[3] or 0) > 0]), ("r", sizes[1], [r for r in rows if (r[3] or 0) < 0])):
        last = (*end[:3], 1.0 if name == "p" else -1.0)
        paths.append(write_files(spark, [*some, last], SCHEMAS["transactions"], str(tmp_path / name), per_file))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):  # the second run starts from the checkpoint and adds nothing
        await_done(J.refund_stream(spark, *paths, out, ck, files_per_trigger=1))
    assert sorted(map(tuple, read_batches(spark, out).where("refund_txn_id < 10000").collect())) == plain_matches(rows)


def plain_audit(rows):
    """Watermark and holder of every row by looking at all sources."""
    highest = {s: None for _, s, _ in rows if s is not None}
    out = []
    for order, source, t in rows:
        low = min(((hi is not None, hi or 0, s) for s, hi in highest.items()), default=(False, 0, None))
        out.append((order, low[1] - 6 if low[0] else None, low[2]))
        if source is not None and t is not None:
            highest[source] = max(t, highest[source] if highest[source] is not None else t)
    return out


@pytest.mark.parametrize("sources, rows_per_block", [(1, 40), (3, 40), (60, 25), (60, 10**6), (900, 100)])
def test_source_lag_for_any_number_of_sources(spark, sources, rows_per_block):
    rnd = random.Random(sources)
    rows = [
        (i * 3, None if rnd.random() < 0.02 else f"s{int(rnd.random() ** 2 * sources)}",
         None if rnd.random() < 0.02 else i // 5 * 100 - rnd.choice([0, 0, 3000]) - 5000)
        for i in range(1200)
    ]
    df = spark.createDataFrame(rows, "seq long, source string, ts long").withColumn("level", F.lit("kept")).repartition(4)
    out = source_lag_audit(df, "source", "seq", "ts", delay=5, rows_per_block=rows_per_block)
    assert out.columns == [*df.columns, "watermark_ms", "holding_source"]
    assert sorted(tuple(r) for r in out.select("seq", "watermark_ms", "holding_source").collect()) == plain_audit(rows)
    assert source_lag_audit(df.limit(0), "source", "seq", "ts").count() == 0


def test_source_lag_reads_its_table_once_for_the_marks_and_once_for_the_rows(spark, tmp_path):
    rows = [(None, "b", 50), *((i // 2, [None, "a", "b", "c"][i // 2 % 4], i // 2 * 10) for i in range(400))]  # every reading twice
    spark.createDataFrame(rows, "seq long, source string, ts long").write.parquet(str(tmp_path / "readings"))
    out = source_lag_audit(spark.read.parquet(str(tmp_path / "readings")), "source", "seq", "ts", delay=5, rows_per_block=40)
    got = out.select("seq", "watermark_ms", "holding_source").collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_audit(rows), key=str)
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 2
