"""The block-split plans give the same rows as the plain single-window plans.

Inputs are built here: one hot key with a large share of the rows, cold
keys, ties in value and time, nulls, NaN, late rows and sparse ids.
"""

import random

import pytest
from pyspark.sql import functions as F

from models import periodic_count_model
from tidemark.operators import lateness as L
from tidemark.operators import running as R
from tidemark.operators import windows as W
from tidemark.operators.scan import Prefix, keyed_prefix, plan_blocks

READING = "seq long, sensor_id string, ts_ms long, temperature double"


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(42)
    rows, seq, t = [], 0, 1_000_000
    for _ in range(600):
        seq += rnd.randint(1, 50)
        t += rnd.randint(0, 3000)
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(1, 12)}"
        ts = t - (rnd.randint(1000, 90_000) if rnd.random() < 0.1 else 0)
        r = rnd.random()
        temp = None if r < 0.03 else float("nan") if r < 0.05 else float(rnd.randint(0, 20))
        rows.append((seq, key, ts, temp))
    return spark.createDataFrame(rows, READING).cache()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _valid(df):
    return df.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))


@pytest.mark.parametrize("rpb", [7, 50, 250])
def test_keyed_prefix_measures(spark, skewed, rpb):
    measures = {
        "s": Prefix("sum", F.col("temperature")),
        "n": Prefix("count", F.col("temperature")),
        "lo": Prefix("min", F.col("temperature")),
        "hi": Prefix("max", F.struct("temperature", "seq")),
        "hx": Prefix("max", F.col("ts_ms"), inclusive=False),
        "p": Prefix("prev", F.struct("seq", "temperature")),
        "c": Prefix("concat", F.col("temperature").cast("int").cast("string")),
    }
    df = _valid(skewed)
    for key in (["sensor_id"], []):
        one = keyed_prefix(df, key, "seq", measures, rows_per_block=10**9)
        many = keyed_prefix(df, key, "seq", measures, rows_per_block=rpb)
        cols = ["seq", *measures]
        assert _rows(one, cols) == _rows(many, cols)


@pytest.mark.parametrize("rpb", [5, 60])
def test_running_operators(spark, skewed, rpb):
    df = _valid(skewed)
    for fn in (R.running_min_by, R.running_max_by, R.running_peak):
        a = fn(df, "sensor_id", "seq", "temperature", ["ts_ms"], rows_per_block=10**9)
        b = fn(df, "sensor_id", "seq", "temperature", ["ts_ms"], rows_per_block=rpb)
        assert _rows(a, ["seq", "best"]) == _rows(b, ["seq", "best"])
    a = R.running_reduce_demo(df, "sensor_id", "seq", "ts_ms", "temperature", rows_per_block=10**9)
    b = R.running_reduce_demo(df, "sensor_id", "seq", "ts_ms", "temperature", rows_per_block=rpb)
    assert _rows(a, a.columns) == _rows(b, b.columns)


@pytest.mark.parametrize("rpb", [9, 80])
def test_session_windows(spark, skewed, rpb):
    measures = {"s": (F.sum("temperature"), "sum"), "n": (F.count(F.lit(1)), "sum"),
                "last": (F.max(F.struct("seq", "ts_ms")), "max"), "hi_seq": (F.max("seq"), "max"),
                "last_ts": (F.max_by("ts_ms", "seq"), "max_by:hi_seq")}
    df = _valid(skewed)
    a = W.session_window(df, "sensor_id", "ts_ms", "seq", measures, "4 seconds", rows_per_block=10**9)
    b = W.session_window(df, "sensor_id", "ts_ms", "seq", measures, "4 seconds", rows_per_block=rpb)
    assert _rows(a, a.columns) == _rows(b, b.columns)
    assert a.count() > 20


@pytest.mark.parametrize("rpb", [11, 90])
def test_count_windows(spark, skewed, rpb):
    df = _valid(skewed)

    def aggs():
        return {"s": F.sum("temperature"), "first": F.min("seq")}

    for key in ("sensor_id", None):
        a = W.count_window(df, key, "seq", aggs(), 5, rows_per_block=10**9)
        b = W.count_window(df, key, "seq", aggs(), 5, rows_per_block=rpb)
        assert _rows(a, a.columns) == _rows(b, b.columns)
    a = W.sliding_count_window(df, "sensor_id", "seq", aggs(), 5, 3, rows_per_block=10**9)
    b = W.sliding_count_window(df, "sensor_id", "seq", aggs(), 5, 3, rows_per_block=rpb)
    assert _rows(a, a.columns) == _rows(b, b.columns)


def _stale_model(rows):
    """Brute force of the stale-timer rule over every earlier small row."""
    out = []
    by_acc = {}
    for r in sorted(rows):
        by_acc.setdefault(r[1], []).append(r)
    for rs in by_acc.values():
        for i in range(1, len(rs)):
            p, r = rs[i - 1], rs[i]
            if not (_small(p) and r[3] is not None and r[3] > 500.0):
                continue
            blocked = any(_small(s) and p[2] < s[2] + 60_000 <= r[2] for s in rs[: i])
            if not blocked:
                out.append(r[0])
    return sorted(out)


def _small(row):
    return row[3] is not None and row[3] < 1.0


@pytest.mark.parametrize("rpb", [6, 40, 300])
def test_periodic_count_blocks(spark, skewed, rpb):
    wm = L.with_watermark(skewed.select("seq", "sensor_id", "ts_ms"), "seq", "ts_ms", 0)
    a = L.periodic_count(wm, "sensor_id", "seq", "ts_ms", "watermark_ms", "4 seconds", rows_per_block=10**9)
    b = L.periodic_count(wm, "sensor_id", "seq", "ts_ms", "watermark_ms", "4 seconds", rows_per_block=rpb)
    model = periodic_count_model(
        [(r[1], r[0], r[2], r[3]) for r in wm.select("seq", "sensor_id", "ts_ms", "watermark_ms").collect()], 4000)
    assert _rows(a, a.columns) == _rows(b, b.columns) == sorted(model)
    assert a.count() > 50


@pytest.mark.parametrize("rows_per_block", [100, 1000])
def test_periodic_count_of_a_steady_series(spark, rows_per_block):
    """Readings at a steady pace, where timers set by different rows never meet."""
    rows = [(i + 1, None if i % 3 else "a", 50_000 + 100 * i, None if i == 0 else 49_899 + 100 * i) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k string, t long, wm long")
    got = L.periodic_count(df, "k", "seq", "t", "wm", "10 seconds", rows_per_block=rows_per_block)
    order = lambda r: (r[0] or "", *r[1:])
    want = periodic_count_model([(r[1], r[0], *r[2:]) for r in rows], 10_000)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(want, key=order)


def test_null_order_rows_are_kept(spark):
    rows = [(None, "a", 1.0), (None, "b", 2.0)] + [(i, "a" if i % 3 else "b", float(i)) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "seq long, k string, v double")
    m = {"s": Prefix("sum", F.col("v")), "n": Prefix("count", F.lit(1))}
    a = keyed_prefix(df, ["k"], "seq", m, rows_per_block=10**9)
    b = keyed_prefix(df, ["k"], "seq", m, rows_per_block=5)
    assert a.count() == b.count() == len(rows)
    assert _rows(a.where("seq is not null"), ["seq", "s", "n"]) == _rows(b.where("seq is not null"), ["seq", "s", "n"])


def test_blocks_stay_small_with_an_outlier_and_a_hot_key(spark):
    df = spark.range(1, 2001).select(
        F.when(F.col("id") == 2000, 10**12).otherwise(F.col("id") * 3).alias("o"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.lit("hot")).alias("k"), F.lit(1).alias("v"),
    )
    plan = plan_blocks(df, "o", 100)
    largest = df.groupBy("k", plan.block_of(F.col("o"))).count().agg(F.max("count")).first()[0]
    assert largest <= 120
    out = keyed_prefix(df, ["k"], "o", {"n": Prefix("sum", F.col("v"))}, 100)
    assert out.groupBy("k").agg(F.max("n").alias("n"), F.count("*").alias("rows")).where("n <> rows").count() == 0


def test_a_burst_fills_no_block(spark):
    """8 % of the rows lie within one thousandth of the time."""
    steady = spark.range(46_000).select((F.col("id") * 1000).alias("t"))
    df = steady.union(spark.range(4_000).select((F.col("id") * 10 + 20_000_003).alias("t")))
    for wanted in (500, 5_000):
        plan = plan_blocks(df, "t", wanted)
        sizes = [r["count"] for r in df.groupBy(plan.block_of(F.col("t")).alias("b")).count().collect()]
        assert max(sizes) <= 1.3 * wanted
        assert len(sizes) <= plan.blocks <= 1.1 * 50_000 / wanted


def test_a_larger_table_has_more_session_tasks(spark):
    df = spark.range(3000).select("id", (F.col("id") % 50).alias("k"), (F.col("id") * 1000).alias("ms"))
    out = W.session_window(df, "k", "ms", "id", {"n": (F.count(F.lit(1)), "sum")}, "10 seconds", rows_per_block=100)
    assert out.rdd.getNumPartitions() >= 30
    assert out.agg(F.sum("n")).first()[0] == 3000
