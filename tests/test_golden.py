"""Recorded input/output pairs of the operators, and their edge cases."""

import pytest
from pyspark.sql import functions as F

from models import periodic_count_model
from tidemark.operators import lateness as L
from tidemark.operators import running as R
from tidemark.operators import windows as W
from tidemark.operators.joins import join_streams, match_pattern
from tidemark.operators.transforms import split_explode

READING = "seq long, sensor_id string, ts_ms long, temperature double"


def readings(spark, rows, key="s"):
    """rows: list of (ts_ms, temperature) or (key, ts_ms, temperature) in arrival order."""
    out = []
    for i, r in enumerate(rows):
        if len(r) == 2:
            out.append((i + 1, key, r[0], float(r[1])))
        else:
            out.append((i + 1, r[0], r[1], float(r[2])))
    return spark.createDataFrame(out, READING)


def sums():
    return {
        "temperature_sum": F.sum("temperature"),
        "readings": F.count(F.lit(1)),
        "last_ts_ms": F.max_by("ts_ms", "seq"),
    }

W1_INPUT = [1000, 2000, 3000, 4000, 4999, 5000, 6000, 7000, 10000, 11000, 12000, 13000, 15000]


def _sums(df):
    return sorted(
        (int(r["window_start"].timestamp() * 1000), r["last_ts_ms"], r["temperature_sum"])
        for r in df.collect()
    )


def test_tumbling_window_recorded(spark):
    df = readings(spark, [(t, 1.0) for t in W1_INPUT])
    got = _sums(W.tumbling_window(df, "sensor_id", "ts_ms", sums(), "5 seconds"))
    assert got == [(0, 4999, 5.0), (5000, 7000, 3.0), (10000, 13000, 4.0), (15000, 15000, 1.0)]


def test_sliding_window_recorded(spark):
    df = readings(spark, [(t, 1.0) for t in W1_INPUT])
    got = _sums(W.sliding_window(df, "sensor_id", "ts_ms", sums(), "10 seconds", "5 seconds"))
    assert got == [
        (-5000, 4999, 5.0), (0, 7000, 8.0), (5000, 13000, 7.0), (10000, 15000, 5.0), (15000, 15000, 1.0)
    ]


def session_measures():
    return {
        "temperature_sum": (F.sum("temperature"), "sum"),
        "readings": (F.count(F.lit(1)), "sum"),
    }


@pytest.mark.parametrize("rows_per_block", [10_000, 2])
def test_session_window_recorded(spark, rows_per_block):
    df = readings(spark, [(t, 1.0) for t in [1000, 2000, 3000, 13001, 15000, 16000, 26001]])
    out = W.session_window(df, "sensor_id", "ts_ms", "seq", session_measures(), "10 seconds",
                           rows_per_block=rows_per_block)
    got = sorted((int(r["window_start"].timestamp() * 1000), int(r["window_end"].timestamp() * 1000),
                  r["readings"]) for r in out.collect())
    assert got == [(1000, 13000, 3), (13001, 26000, 3), (26001, 36001, 1)]


@pytest.mark.parametrize("rows_per_block", [10_000, 1])
def test_session_rows_exactly_one_gap_apart_merge(spark, rows_per_block):
    df = readings(spark, [(t, 1.0) for t in [1000, 11000, 21001]])
    out = W.session_window(df, "sensor_id", "ts_ms", "seq", session_measures(), "10 seconds",
                           rows_per_block=rows_per_block)
    got = sorted((int(r["window_start"].timestamp() * 1000), int(r["window_end"].timestamp() * 1000),
                  r["readings"]) for r in out.collect())
    assert got == [(1000, 21000, 2), (21001, 31001, 1)]


def test_count_window_recorded(spark):
    ts = [1000, 2000, 3000, 4000, 8000, 18000, 28000, 38000, 39000, 49000]
    df = readings(spark, [(t, 1.0) for t in ts])
    out = W.count_window(df, "sensor_id", "seq", {"s": F.sum("temperature"), "last": F.max_by("ts_ms", "seq")}, 5)
    assert sorted((r["last"], r["s"]) for r in out.collect()) == [(8000, 5.0), (49000, 5.0)]


def test_count_window_short_tail_emits_nothing(spark):
    df = readings(spark, [(t, 1.0) for t in [1, 2, 3, 4]])
    assert W.count_window(df, "sensor_id", "seq", {"s": F.sum("temperature")}, 5).count() == 0


def test_sliding_count_window_recorded(spark):
    rows = [(t * 1000, 1.0) for t in range(1, 9)] + [(9000, 2.0)]
    df = readings(spark, rows)
    out = W.sliding_count_window(df, "sensor_id", "seq", {"s": F.sum("temperature"),
                                                          "n": F.count(F.lit(1))}, 5, 3)
    assert sorted((r["fire_no"], r["s"], r["n"]) for r in out.collect()) == [(3, 3.0, 3), (6, 5.0, 5), (9, 6.0, 5)]


def test_window_event_count_recorded(spark):
    df = readings(spark, [("a", 2000, 1), ("a", 5000, 1), ("b", 15000, 1), ("b", 25000, 1)])
    out = W.tumbling_window(df, "sensor_id", "ts_ms", {"n": F.count(F.lit(1))}, "10 seconds")
    got = sorted((r["sensor_id"], int(r["window_start"].timestamp() * 1000), r["n"]) for r in out.collect())
    assert got == [("a", 0, 2), ("b", 10000, 1), ("b", 20000, 1)]


def test_window_floor_before_epoch(spark):
    df = readings(spark, [(-1, 1.0), (-10000, 1.0), (-10001, 1.0)])
    out = W.tumbling_window(df, "sensor_id", "ts_ms", {"n": F.count(F.lit(1))}, "10 seconds")
    got = sorted((int(r["window_start"].timestamp() * 1000), r["n"]) for r in out.collect())
    assert got == [(-20000, 1), (-10000, 2)]


@pytest.mark.parametrize("rows_per_block", [10_000, 2])
def test_watermark_recorded(spark, rows_per_block):
    df = readings(spark, [(t, 1.0) for t in [2000, 3000, 4000, 2000, 5000]])
    out = L.lateness_audit(df, "seq", "ts_ms", 0, rows_per_block=rows_per_block).orderBy("seq")
    assert [r["watermark_ms"] for r in out.collect()] == [None, 1999, 2999, 3999, 3999]
    assert [r["late"] for r in out.collect()] == [False, False, False, True, False]


@pytest.mark.parametrize("rows_per_block", [10_000, 2])
def test_source_lag_recorded(spark, rows_per_block):
    ts = [2000, 1000, 5000, 6000, 16000, 26000, 36000]
    rows = [(i + 1, "s", t, 1.0, "A" if i % 2 == 0 else "B") for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, READING + ", channel string")
    out = L.source_lag_audit(df, "channel", "seq", "ts_ms", 0, rows_per_block=rows_per_block).orderBy("seq")
    got = [(r["watermark_ms"], r["holding_source"]) for r in out.collect()]
    assert [g[0] for g in got] == [None, None, 999, 999, 4999, 5999, 15999]
    assert got[0][1] == "A" and got[1][1] == "B" and got[2][1] == "B"


def _late_input(spark, ts, rows_per_block=10_000):
    df = readings(spark, [(t, 1.0) for t in ts])
    return L.with_watermark(df, "seq", "ts_ms", 3000, rows_per_block=rows_per_block)


LATE_TS = [2000, 7000, 8000, 9000, 10000, 12000, 13000, 6000, 7500, 12000, 13000, 15000, 17000, 18000, 1000]


@pytest.mark.parametrize("rows_per_block", [10_000, 3])
def test_allowed_lateness_recorded(spark, rows_per_block):
    wm = _late_input(spark, LATE_TS, rows_per_block)
    fired = L.window_with_lateness(wm, ["sensor_id"], "seq", "ts_ms", "watermark_ms", "temperature")
    rows = {(r["window_start_ms"], r["trigger"]): (r["last_time"], r["value_sum"]) for r in fired.collect()}
    assert rows[(-5000, None)] == (2000, 1.0)
    assert rows[(0, None)] == (9000, 4.0)
    repeats = sorted((v[0], v[1]) for k, v in rows.items() if k[1] is not None)
    assert repeats == [(6000, 5.0), (7500, 6.0)]
    assert rows[(5000, None)] == (13000, 10.0)
    side = L.late_rows(wm, "ts_ms", "watermark_ms")
    assert [(r["ts_ms"], r["temperature"]) for r in side.collect()] == [(1000, 1.0)]


def test_running_max_recorded(spark):
    t = 1655676604643
    df = readings(spark, [("a", t, 89.4), ("b", t, 70.7), ("c", t, 55.6), ("a", t + 1, 32.2), ("b", t + 1, 100.1)])
    out = R.running_max(df, "sensor_id", "seq", "temperature", keep_first=["ts_ms"]).orderBy("seq")
    assert [(r["sensor_id"], r["ts_ms"], r["temperature"]) for r in out.collect()] == [
        ("a", t, 89.4), ("b", t, 70.7), ("c", t, 55.6), ("a", t, 89.4), ("b", t, 100.1)]


def test_running_max_by_recorded(spark):
    t = 1655676604643
    df = readings(spark, [("a", t + 1, 32.2), ("b", t, 70.7), ("c", t, 55.6), ("a", t, 89.4), ("b", t + 1, 100.1)])
    out = R.running_max_by(df, "sensor_id", "seq", "temperature", ["ts_ms", "temperature"]).orderBy("seq")
    got = [(r["sensor_id"], r["best"]["ts_ms"], r["best"]["temperature"]) for r in out.collect()]
    assert got == [("a", t + 1, 32.2), ("b", t, 70.7), ("c", t, 55.6), ("a", t, 89.4), ("b", t + 1, 100.1)]


@pytest.mark.parametrize("rows_per_block", [10_000, 2])
def test_running_peak_recorded(spark, rows_per_block):
    df = readings(spark, [(2000, 1), (3000, 2), (4000, 5), (4000, 3), (5000, 2)])
    out = R.running_peak(df, "sensor_id", "seq", "temperature", ["ts_ms", "temperature"],
                         rows_per_block=rows_per_block).orderBy("seq")
    got = [(r["best"]["ts_ms"], r["best"]["temperature"]) for r in out.collect()]
    assert got == [(2000, 1.0), (3000, 2.0), (4000, 5.0), (4000, 5.0), (4000, 5.0)]


@pytest.mark.parametrize("fn,expect", [(R.running_max_by, 1000), (R.running_peak, 2000)])
def test_tie_breaks(spark, fn, expect):
    df = readings(spark, [(1000, 5), (2000, 5)])
    out = fn(df, "sensor_id", "seq", "temperature", ["ts_ms"]).orderBy("seq")
    assert [r["best"]["ts_ms"] for r in out.collect()] == [1000, expect]


def test_running_avg_and_count(spark):
    df = readings(spark, [(1, 1), (2, 2), (3, 3), (4, 6)])
    out = R.running_avg(df, "sensor_id", "seq", "temperature").orderBy("seq")
    assert [r["avg"] for r in out.collect()] == [1.0, 1.5, 2.0, 3.0]
    df2 = readings(spark, [("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("b", 4, 0)])
    out2 = R.running_count(df2, "sensor_id", "seq").orderBy("seq")
    assert [r["count"] for r in out2.collect()] == [1, 2, 1, 2]


def test_previous_row(spark):
    df = readings(spark, [("a", 1000, 1), ("b", 1000, 1), ("b", 1000, 1)])
    out = R.previous_row(df, "sensor_id", "seq", ["seq", "ts_ms", "temperature"]).orderBy("seq")
    got = [None if r["prev"] is None else (r["prev"]["ts_ms"], r["prev"]["temperature"]) for r in out.collect()]
    assert got == [None, None, (1000, 1.0)]


def test_running_concat(spark):
    df = spark.createDataFrame([(i, 1, c) for i, c in enumerate("abcd")], "row_id long, id long, d string")
    out = R.running_concat(df, "id", "row_id", "d").orderBy("row_id")
    assert [r["history"] for r in out.collect()] == ["a", "ab", "abc", "abcd"]


TXN = "txn_id long, account_id long, ts_ms long, amount double"


def test_join_streams_all_pairs(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2)], "key string, l int")
    right = spark.createDataFrame([("k", 1), ("k", 2), ("k", 3)], "key string, r int")
    assert join_streams(left, right, "key").count() == 6


ACTIONS = "action_id long, user_id string, action string"
RULES = "rule_id long, action1 string, action2 string, valid_from long"


def test_match_pattern_recorded(spark):
    acts = spark.createDataFrame([(1, "a", "login"), (2, "a", "pay"), (3, "b", "login"), (4, "b", "buy")], ACTIONS)
    rules = spark.createDataFrame([(1, "login", "pay", 0)], RULES)
    out = match_pattern(acts, rules).collect()
    assert [(r["user_id"], r["rule_id"]) for r in out] == [("a", 1)]


def test_match_pattern_not_adjacent_and_before_first_rule(spark):
    acts = spark.createDataFrame(
        [(1, "a", "login"), (2, "a", "view"), (3, "a", "pay"), (10, "b", "login"), (20, "b", "pay"),
         (30, "c", "login"), (40, "c", "Pay"), (50, "c", None), (60, "c", "login"), (70, "c", "pay")],
        ACTIONS)
    rules = spark.createDataFrame([(1, "login", "pay", 20), (2, "view", "buy", 65), (3, "login", "pay", 68)], RULES)
    got = sorted((r["user_id"], r["rule_id"], r["second_order"]) for r in match_pattern(acts, rules).collect())
    assert got == [("b", 1, 20), ("c", 3, 70)]


def test_match_pattern_as_of_path_equals_broadcast(spark):
    import random

    rnd = random.Random(1)
    acts = spark.createDataFrame(
        [(i, f"u{rnd.randrange(3)}", rnd.choice(["login", "pay", "view", "buy"])) for i in range(1, 80)],
        ACTIONS)
    rules = spark.createDataFrame([(1, "login", "pay", 5), (2, "view", "buy", 20), (3, "pay", "view", 40)], RULES)
    a = sorted(tuple(r) for r in match_pattern(acts, rules).collect())
    b = sorted(tuple(r) for r in match_pattern(acts, rules, max_broadcast_rules=1, rows_per_block=7).collect())
    assert a == b and len(a) > 0


def test_split_explode_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a__b__",), ("sensor_80",), ("___",)], "v string")
    got = [(r["v"], r["pos"], r["fragment"]) for r in split_explode(df, "v", "_").collect()]
    assert got == [("a__b__", 1, "a"), ("a__b__", 2, ""), ("a__b__", 3, "b"),
                   ("sensor_80", 1, "sensor"), ("sensor_80", 2, "80")]


def test_periodic_count_recorded(spark):
    rows = [("a", 2000), ("a", 8000), ("a", 12000), ("a", 13000), ("a", 14000),
            ("b", 4000), ("b", 14000), ("b", 15000), ("a", 15000), ("a", 25000)]
    df = spark.createDataFrame([(i + 1, k, t) for i, (k, t) in enumerate(rows)], "seq long, sensor_id string, ts_ms long")
    wm = L.with_watermark(df, "seq", "ts_ms", 0)
    got = L.periodic_count(wm, "sensor_id", "seq", "ts_ms", "watermark_ms", "10 seconds").collect()
    fired = sorted((r["sensor_id"], r["timer_ms"], r["readings"]) for r in got)
    assert ("a", 12000, 4) in fired and ("b", 14000, 3) in fired and ("a", 24000, 7) in fired
    model = periodic_count_model([(r[1], r[0], r[2], r[3]) for r in
                                    wm.select("seq", "sensor_id", "ts_ms", "watermark_ms").collect()], 10_000)
    assert fired == sorted(model)
