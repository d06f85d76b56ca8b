"""User-function operators against plain Python, and checks of physical plans."""

import os
import random
from base64 import b64encode

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import udfs as U
from tidemark.operators.lateness import lateness_audit
from tidemark.operators.windows import sliding_window
from tidemark.plans import readings as rd
from tidemark.plans import text
from tidemark.plans import user_functions as uf
from tidemark.plans.transactions import fraud_alert_stale_timers
from tidemark.sources import generate
from tidemark.sources.tables import SCHEMAS

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_map_udf_forms(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (2, "b", None)], "seq long, sensor_id string, temperature double")
    a = U.map_udf(df, uf.ReadingLabel(), "string", ["sensor_id", "temperature"]).orderBy("seq").collect()
    b = U.map_udf(df, lambda s, t: f"{s}:{t}", "string", ["sensor_id", "temperature"]).orderBy("seq").collect()
    c = U.map_udf(df, lambda t: t + 10, "double", ["temperature"], vectorized=True).orderBy("seq").collect()
    assert [r["value"] for r in a] == [r["value"] for r in b] == ["a:1.5", "b:None"]
    assert c[0]["value"] == 11.5 and c[1]["value"] is None


def test_filter_udf_with_parameter(spark):
    # Made-up text lines for the test.
    lines = ["x ALERT y", "alert", None, "ALERTS", "nonALERT", ""]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    got = sorted(r["line_id"] for r in U.filter_udf(df, uf.ContainsKeyword("ALERT"), ["value"], True).collect())
    assert got == [i for i, v in enumerate(lines) if v is not None and "ALERT" in v]
    got2 = sorted(r["line_id"] for r in U.filter_udf(df, lambda v: v is not None and len(v) > 5, ["value"]).collect())
    assert got2 == [0, 3, 4]


def test_flat_map_udf(spark):
    rows = [(1, "a,b,,c"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = sorted(tuple(r) for r in U.flat_map_udf(df, uf.FieldSplitter(","), "line_id long, pos int, field string").collect())
    want = sorted((i, p + 1, f) for i, v in rows if v is not None for p, f in enumerate(v.split(",")))
    assert got == want


class _Tagger:
    def open(self):
        import uuid

        self.tag = uuid.uuid4().hex
        self.opened = getattr(self, "opened", 0) + 1

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "tag": self.tag, "opened": self.opened})

    def close(self):
        self.tag = None


def test_map_with_setup_opens_once_per_task(spark):
    df = spark.range(0, 5000, numPartitions=4).withColumnRenamed("id", "seq")
    out = U.map_with_setup(df, _Tagger, "seq long, tag string, opened int")
    rows = out.collect()
    assert len(rows) == 5000 and {r["opened"] for r in rows} == {1}
    assert len({r["tag"] for r in rows}) == 4


def test_aggregate_udf_equals_builtin(spark):
    rnd = random.Random(1)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(20)}", float(rnd.randint(0, 50))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "sensor_id string, temperature double").repartition(6)
    got = U.aggregate_udf(df, "sensor_id", "temperature", uf.MeanAccumulator(),
                          "total double, n bigint", "readings bigint, mean_temperature double")
    want = df.groupBy("sensor_id").agg(F.count("*").alias("n"), F.avg("temperature").alias("m"))
    g = {r[0]: (r[1], round(r[2], 9)) for r in got.collect()}
    w = {r[0]: (r[1], round(r[2], 9)) for r in want.collect()}
    assert g == w


def test_aggregate_udf_hands_on_many_keys(spark, monkeypatch):
    monkeypatch.setattr(U, "MAX_OPEN_KEYS", 3)
    df = spark.createDataFrame([(None if i % 9 == 0 else f"k{i % 9}", float(i)) for i in range(500)], "k string, v double")
    got = U.aggregate_udf(df, "k", "v", uf.MeanAccumulator(), "total double, n bigint", "n bigint, mean double")
    assert sorted(map(str, got.collect())) == sorted(map(str, df.groupBy("k").agg(F.count("v").alias("n"), F.avg("v").alias("mean")).collect()))


def test_fold_takes_any_function_and_type(spark):
    rows = [(i, None if i % 4 == 0 else "ab"[i % 2], "xyz"[i % 3]) for i in range(40)]
    df = spark.createDataFrame(rows, "i long, k string, v string").repartition(5)
    want, so_far = [], {}
    for i, k, v in rows:
        so_far[k] = f"({so_far[k]}{v})" if k in so_far else v
        want.append((k, i, so_far[k]))
    got = U.fold_udf(df, "k", "i", "v", lambda a, b: f"({a}{b})", "text")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_generated_readings_are_whole_and_repeatable(spark, monkeypatch):
    sensors = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "sensor_id string")
    first = generate.generate_readings(sensors, ticks=25, seed=3).collect()
    assert sorted((r["sensor_id"], r["tick"]) for r in first) == [(s, t) for s in "ab" for t in range(25)]
    monkeypatch.setattr(generate, "RUN", 4)  # dealt out in other runs
    again = generate.generate_readings(sensors, ticks=25, seed=3, rows_per_block=7).collect()
    steps = lambda rows: {(r["sensor_id"], r["tick"]): round(r["temperature"], 9) for r in rows}
    assert steps(first) == steps(again)


def test_unified_readings_equal_a_plain_merge(spark, tmp_path):
    """Lines and messages are made up for the test."""
    at = None
    readings = [(1, "s", 1000, 21.5, "gw", at), (2, "s", 1000, 21.5, "gw", at), (3, "s", -1, float("nan"), "gw", at), (4, "t", -1, 3.0, "gw", at)]
    lines = [(1, "c", at, "s,1000,21.50"), (2, "c", at, "S,1000,21.5"), (3, "c", at, "s,x,1"), (4, "c", at, None)]
    lines.append((5, "c", at, f"u,{-2**63},1"))
    bodies = [b64encode(b).decode() for b in (b"s, 1000 ,21.5,more", b"s,86400000,-1", b"{}")] + ["?", None]
    tables = {"readings": readings, "sensor_lines": lines, "payloads": [(i, "d", at, b) for i, b in enumerate(bodies)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    merged, unusable = text.unify_readings(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, merged.collect())) == [
        ("S", 1000, 21.5), ("s", 1000, 21.5), ("s", 86400000, -1.0), ("t", -1, 3.0), ("u", -2**63, 1.0)]
    assert sorted((r["feed"], r["id"]) for r in unusable.where("reason is not null").collect()) == [
        ("payloads", 2), ("payloads", 3), ("payloads", 4), ("sensor_lines", 3), ("sensor_lines", 4)]
    days = {(r["sensor_id"], r["epoch_day"]): r["readings"] for r in text.unified_reading_report(spark, str(tmp_path)).collect()}
    assert days == {("S", 0): 1, ("s", 0): 1, ("s", 1): 1, ("t", -1): 1, ("u", -(2**63) // 86400000): 1}


class SmallThenLarge:
    """Alerts on a large amount right after a small one, unless a timer of any small one lies between."""

    def process(self, key, row, state, timers):
        small, amount = state.pop("small", None), row["amount"] or 20.0
        if amount < 1:
            state["small"] = row["txn_id"]
            timers.add(row["ts_ms"] + 60_000)
        return [(key, row["txn_id"], small, amount, row["ts_ms"])] if small and amount > 500 else []

    def on_timer(self, key, when, state, timers):
        state.clear()
        return []


def test_keyed_process_equals_stale_timer_rule_on_ordered_clock(spark, tmp_path):
    rnd = random.Random(3)
    rows, t = [], 1_000_000
    for i in range(500):
        t += rnd.randint(0, 40_000)
        rows.append((i + 1, rnd.choice([1, 2, 3]), t, rnd.choice([0.5, 0.9, 700.0, 20.0, None])))
    base = str(tmp_path)
    spark.createDataFrame(rows, "txn_id long, account_id long, ts_ms long, amount double") \
        .write.parquet(f"{base}/transactions.parquet")
    schema = "account_id bigint, txn_id bigint, small_txn_id bigint, amount double, ts_ms bigint"
    df = spark.read.parquet(f"{base}/transactions.parquet")
    a = sorted(tuple(r) for r in U.keyed_process(df, "account_id", "txn_id", "ts_ms", SmallThenLarge, schema).collect())
    b = sorted(tuple(r) for r in fraud_alert_stale_timers(spark, base).collect())
    assert a == b and len(a) > 0


def test_builtin_jobs_run_without_python(spark):
    base = _sf("sf0.001")
    for job in (rd.daily_sensor_totals, rd.running_peak, rd.session_window_sums, rd.count_window_sums,
                rd.sliding_count_window_sums, rd.previous_reading, rd.split_sensor_ids):
        plan = _plan(job(spark, base))
        assert not any(n in plan for n in PYTHON_NODES), job.__name__


def test_scan_prunes_columns_and_pushes_filters(spark):
    base = _sf("sf0.001")
    plan = _plan(rd.hot_readings_filter(spark, base))
    assert "PushedFilters: [IsNotNull(temperature), GreaterThan(temperature,30.0)]" in plan
    daily = _plan(rd.daily_sensor_totals(spark, base))
    read_schema = daily.split("ReadSchema:")[1].split("\n")[0]
    assert "channel" not in read_schema and "received_at" not in read_schema


def test_block_plan_partitions_the_big_side(spark):
    df = rd.readings(spark, _sf("sf0.001"))
    for rows_per_block in (500, 10**9):  # one plan for every size
        plan = _plan(lateness_audit(df, "seq", "ts_ms", 0, rows_per_block=rows_per_block))
        assert "__block" in plan and "BroadcastHashJoin" in plan


def plain_windows(rows, size, slide):
    """Sum and number of readings of every key and window by trying all starts near a reading."""
    out = {}
    for key, t, v in rows:
        for start in range((t // slide) * slide, t - size, -slide) if t is not None else ():
            total, n = out.get((key, start), (0, 0))
            out[key, start] = total + v, n + 1
    return out


@pytest.mark.parametrize("size, slide", [(10_000, 5_000), (10_000, 3_000), (2_000, 5_000)])
@pytest.mark.parametrize("step, combined_first", [(40_000, False), (100, True)])
def test_sliding_windows_combine_rows_before_the_shuffle_only_if_many_share_a_window(spark, size, slide, step, combined_first):
    rows = [([None, "a", "a", "b"][i % 4], None if i % 50 == 7 else i * step - 20_000, i) for i in range(20_000)] + [("a", 0, 1)] * 2
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(3)
    out = sliding_window(df, "k", "t", {"total": F.sum("v"), "n": F.count("*")}, size, slide, rows_per_task=2_000)
    got = out.select("k", F.unix_millis("window_start"), "total", "n").collect()
    assert {(k, start): (total, n) for k, start, total, n in got} == plain_windows(rows, size, slide)
    assert len(got) == len(plain_windows(rows, size, slide))
    below_shuffle = _plan(out).split("Initial Plan")[0].split("Exchange", 1)[1]
    assert slide > size or ("HashAggregate" in below_shuffle) == combined_first
