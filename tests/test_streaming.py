"""Stream forms against table forms, in several batch splits and across restarts.

Inputs are built here and written as ordered Parquet files; each file is
one micro-batch (files are taken oldest first).
"""

import datetime as dt
import glob
import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from models import periodic_count_model
from streams import write_files
from tidemark.operators import lateness as L
from tidemark.operators import running as R
from tidemark.operators.joins import match_pattern
from tidemark.sources.lines import parse_readings, parsed_only
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import io
from tidemark.streaming import jobs as J
from tidemark.streaming.io import await_done, read_batches

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _readings(n=300, seed=3):
    rnd = random.Random(seed)
    rows, seq, t = [], 0, 1_000_000
    for _ in range(n):
        seq += rnd.randint(1, 9)
        t += rnd.randint(0, 2500)
        ts = t - (rnd.randint(3000, 40_000) if rnd.random() < 0.1 else 0)
        temp = None if rnd.random() < 0.03 else float(rnd.randint(0, 12))
        rows.append((seq, rnd.choice(["hot", "hot", "a", "b"]), ts, temp, "gw", None))
    return rows


def test_running_concat_resumes_after_restart(spark, tmp_path):
    rnd = random.Random(5)
    rows = [(i * 2 + 1, rnd.choice([1, 2, 3]), rnd.choice(["a", "b ", None, "é"]), None, None, None)
            for i in range(80)]
    schema = SCHEMAS["equipment_rows"]
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    write_files(spark, rows[:40], schema, src, 10)
    await_done(J.running_concat_stream(spark, src, out, ck, files_per_trigger=1))
    write_files(spark, rows[40:], schema, src + "_second", 10)
    now = time.time()
    for i, f in enumerate(sorted(glob.glob(src + "_second/part-*"))):
        target = f"{src}/late-{os.path.basename(f)}"
        os.rename(f, target)
        os.utime(target, (now + i, now + i))
    await_done(J.running_concat_stream(spark, src, out, ck, files_per_trigger=1))
    got = sorted(tuple(r) for r in read_batches(spark, out).select("row_id", "id", "history").collect())
    table = R.running_concat(spark.createDataFrame(rows, schema).where("description1 is not null"),
                             "id", "row_id", "description1")
    assert got == sorted(tuple(r) for r in table.select("row_id", "id", "history").collect())


@pytest.mark.parametrize("per_file", [3, 100])
def test_periodic_count_any_batch_split(spark, tmp_path, per_file):
    keys = [("a", 2000), ("a", 8000), ("a", 12000), ("a", 13000), ("a", 14000),
            ("b", 4000), ("b", 14000), ("b", 15000), ("a", 15000), ("a", 25000)]
    rnd = random.Random(per_file)
    t = 30_000
    for _ in range(60):
        t += rnd.randint(0, 4000)
        keys.append((rnd.choice(["a", "b", "c"]), t - (rnd.randint(5000, 30_000) if rnd.random() < 0.2 else 0)))
    keys.append(("end", 10**12))
    rows = [(i + 1, k, t, 1.0, "gw", None) for i, (k, t) in enumerate(keys)]
    src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), per_file)
    stamped, out, ck = str(tmp_path / "stamped"), str(tmp_path / "out"), str(tmp_path / "ck")
    await_done(J.stamped_readings_stage(spark, src, stamped, str(tmp_path / "ck0"), files_per_trigger=3), 300)
    await_done(J.periodic_count_stream(spark, stamped, out, ck), 300)
    await_done(J.periodic_count_stream(spark, stamped, out, ck), 300)
    got = sorted(tuple(r) for r in read_batches(spark, out).where("sensor_id != 'end'").collect())
    df = spark.createDataFrame(rows, SCHEMAS["readings"]).where("sensor_id != 'end'")
    wm = L.with_watermark(df.select("seq", "sensor_id", "ts_ms"), "seq", "ts_ms", 0)
    want = sorted(tuple(r) for r in L.periodic_count(wm, "sensor_id", "seq", "ts_ms", "watermark_ms").collect())
    assert ("a", 12000, 4) in want and ("b", 14000, 3) in want
    assert got == want


def test_window_sums_drop_late_exact(spark, tmp_path):
    ts = [1000, 2000, 3000, 4000, 4999, 5000, 6000, 7000, 2500, 9999, 4000, 12000, 10**12]
    rows = [(i + 1, "s" if t < 10**12 else "end", t, 1.0, "gw", None) for i, t in enumerate(ts)]
    src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), 4)
    stamped, out, ck = str(tmp_path / "stamped"), str(tmp_path / "out"), str(tmp_path / "ck")
    await_done(J.stamped_readings_stage(spark, src, stamped, str(tmp_path / "ck0"), valid_only=True,
                                        drop_closed_window="5 seconds", files_per_trigger=1), 300)
    await_done(J.window_sums_drop_late_stream(spark, stamped, out, ck), 300)
    await_done(J.window_sums_drop_late_stream(spark, stamped, out, ck), 300)
    got = sorted((int(r["window_start"].timestamp() * 1000), r["readings"], r["last_ts_ms"])
                 for r in spark.read.parquet(out).where("sensor_id = 's'").collect())
    assert got == [(0, 5, 4999), (5000, 4, 9999), (10000, 1, 12000)]


def session_model(rows, gap):
    """Sessions by sensor, row by row; the watermark is the highest time so far less one."""
    high, open_, done, dropped = None, {}, [], 0
    for seq, key, t, v, *_ in rows:
        mine = open_.setdefault(key, [])
        if high is not None:
            done += [(key, *s) for s in mine if s[1] <= high]
            mine[:] = [s for s in mine if s[1] > high]
        near = [s for s in mine if s[0] - gap <= t <= s[1]]
        if near or high is None or t + gap > high:
            mine[:] = [s for s in mine if s not in near]
            mine.append((min([t, *(s[0] for s in near)]), max([t + gap, *(s[1] for s in near)]), 1 + sum(s[2] for s in near), t))
        else:
            dropped += 1
        high = t if high is None else max(high, t)
    return sorted(done + [(k, *s) for k, mine in open_.items() for s in mine]), dropped


@pytest.mark.parametrize("per_file", [7, 100])
def test_running_stats_and_count_windows_for_any_batch_split(spark, tmp_path, per_file):
    rnd = random.Random(9)
    rows = [(i, rnd.choice("ab"), i * 10, rnd.choice([1.0, 2.0, 3.0, None, float("nan")]), "gw", None) for i in range(1, 61)]
    src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), per_file)
    stats, sums, seen = [], [], {}
    for seq, key, t, v, *_ in rows:
        if v is not None and v == v:
            mine = seen.setdefault(key, [])
            mine.append((v, seq))
            vs = [x for x, _ in mine]
            stats.append((seq, key, len(vs), sum(vs), min(vs), max(vs), sum(vs) / len(vs), max(mine)[1]))
            if len(vs) % 3 == 0:
                sums.append((key, len(vs) // 3, mine[-3][1], seq, sum(vs[-3:]), t))
    await_done(J.running_stats_stream(spark, src, str(tmp_path / "a"), str(tmp_path / "ck1"), files_per_trigger=3), 300)
    await_done(J.count_window_stream(spark, src, str(tmp_path / "b"), str(tmp_path / "ck2"), 3, files_per_trigger=3), 300)
    assert sorted(map(tuple, read_batches(spark, str(tmp_path / "a")).collect())) == sorted(stats)
    assert sorted(map(tuple, read_batches(spark, str(tmp_path / "b")).collect())) == sorted(sums)


def recent_models(rows, n, size, slide, ttl):
    """Sliding sums, lists above 1.5 and recent readings, row by row."""
    sums, lists, recent, seen, high, clocks = [], [], [], {}, {}, {}
    for seq, key, t, v, _, at in rows:
        mine = clocks.setdefault(key, [])
        now = max([at, *(c for _, c in mine)])
        mine.append((seq, now))
        recent.append((seq, key, [q for q, c in mine if c > now - ttl]))
        if v is not None:
            values = seen.setdefault(key, [])
            values.append(v)
            if len(values) % slide == 0:
                sums.append((key, seq, sum(values[-size:]), len(values[-size:]), t))
            if v > 1.5:
                kept = high.setdefault(key, [])
                kept.append((seq, t, v))
                if len(kept) % n == 0:
                    lists.append((key, len(kept) // n, kept[-n:]))
    return sums, lists, recent


@pytest.mark.parametrize("fail", [False, True])
def test_streams_of_recent_readings_survive_failures(spark, tmp_path, monkeypatch, fail):
    """With ``fail`` every job is lost once, after a batch is written and before it is committed."""
    rnd, start = random.Random(4), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    clock = lambda i: start + dt.timedelta(milliseconds=700 * i - rnd.choice([0, 0, 3000]))
    rows = [(i, rnd.choice("ab"), i * 10, rnd.choice([1.0, 2.0, 3.0, None]), "gw", clock(i)) for i in range(1, 61)]
    src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), 7)
    whole, broken = io.batch_writer, set()

    def losing_writer(out_path):
        write = whole(out_path)

        def each(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1 and out_path not in broken:
                broken.add(out_path)
                raise RuntimeError("lost")

        return each

    if fail:
        monkeypatch.setattr(io, "batch_writer", losing_writer)
    jobs = (J.sliding_count_window_stream, J.exceedance_batch_stream, J.recent_history_stream)
    for job, want in zip(jobs, recent_models(rows, 3, 5, 3, dt.timedelta(seconds=4))):
        out, ck = str(tmp_path / job.__name__), str(tmp_path / f"{job.__name__}-ck")
        if fail:
            with pytest.raises(Exception, match="lost"):
                await_done(job(spark, src, out, ck, files_per_trigger=2))
        await_done(job(spark, src, out, ck, files_per_trigger=2))
        plain = lambda v: [tuple(x) if isinstance(x, tuple) else x for x in v] if isinstance(v, list) else v
        got = [tuple(plain(v) for v in r) for r in read_batches(spark, out).collect()]
        assert sorted(got) == sorted(want) and want


def test_word_counts_of_a_stream_in_several_runs(spark, tmp_path):
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    lines = [(i, "c", at + dt.timedelta(seconds=i % 12), v) for i, v in enumerate(["a B a", None, "b-a", " ", "Zöla z"] * 5)]
    src = write_files(spark, lines, "line_id long, channel string, received_at timestamp, value string", str(tmp_path / "src"), 4)
    for _ in range(2):
        await_done(J.word_count_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_trigger=2))
    got = Counter({(int(r[0].timestamp()), r[2]): r[3] for r in J.word_counts_of(read_batches(spark, str(tmp_path / "out"))).collect()})
    want = Counter((int(t.timestamp()) // 5 * 5, w) for _, _, t, v in lines for w in re.findall("[a-z0-9_]+", (v or "").lower()))
    assert got == want


@pytest.mark.parametrize("per_file", [7, 100])
def test_session_stream_drops_rows_of_closed_sessions(spark, tmp_path, per_file):
    rnd, t, rows = random.Random(3), 50_000, []
    for i in range(90):
        t += rnd.randint(0, 6000)
        late = rnd.randint(5000, 40_000) if rnd.random() < 0.3 else 0
        rows.append((i + 1, rnd.choice("abc"), t - late, 1.0, "gw", None))
    rows.append((1000, "end", 10**12, 1.0, "gw", None))
    want, dropped = session_model(rows[:-1], 10_000)
    assert dropped > 3
    src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), per_file)
    stamped, out, ck = str(tmp_path / "stamped"), str(tmp_path / "out"), str(tmp_path / "ck")
    await_done(J.stamped_readings_stage(spark, src, stamped, str(tmp_path / "ck0"), valid_only=True, files_per_trigger=3), 300)
    await_done(J.session_sums_drop_late_stream(spark, stamped, out, ck), 300)
    await_done(J.session_sums_drop_late_stream(spark, stamped, out, ck), 300)
    got = sorted(
        (r["sensor_id"], int(r["window_start"].timestamp() * 1000), int(r["window_end"].timestamp() * 1000), r["readings"], r["last_ts_ms"])
        for r in read_batches(spark, out).where("sensor_id <> 'end'").collect()
    )
    assert got == want


def test_stateful_stream_runs_with_the_default_state_store(spark, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before, plain = spark.conf.get(name), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, plain)
    try:
        rows = [(i, "a", i, float(i % 5), "gw", None) for i in range(1, 20)]
        src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), 10)
        out = str(tmp_path / "out")
        await_done(J.jump_alert_stream(spark, src, out, str(tmp_path / "ck"), threshold=3.0))
        assert read_batches(spark, out).count() == 3  # each fall from 4 to 0
        assert spark.conf.get(name) == plain
    finally:
        spark.conf.set(name, before)


@pytest.mark.parametrize("per_file", [2, 50])
def test_late_window_stream_equals_table(spark, tmp_path, per_file):
    ts = [2000, 7000, 8000, 9000, 10000, 12000, 13000, 6000, 7500, 12000, 13000, 15000, 17000, 18000, 1000]
    rnd = random.Random(per_file)
    t = 20_000
    for _ in range(40):
        t += rnd.randint(0, 3000)
        ts.append(t - (rnd.randint(2000, 12_000) if rnd.random() < 0.25 else 0))
    rows = [(i + 1, rnd.choice(["s", "s", "u"]) if i >= 15 else "s", x, float(rnd.randint(1, 3)), "gw", None)
            for i, x in enumerate(ts)]
    rows.append((len(rows) + 1, "end", 10**12, 0.0, "gw", None))
    src = write_files(spark, rows, SCHEMAS["readings"], str(tmp_path / "src"), per_file)
    stamped, out, ck = str(tmp_path / "stamped"), str(tmp_path / "out"), str(tmp_path / "ck")
    await_done(J.stamped_readings_stage(spark, src, stamped, str(tmp_path / "ck0"), delay=3000,
                                        valid_only=True, files_per_trigger=2), 300)
    await_done(J.late_window_stream(spark, stamped, out, ck), 300)
    await_done(J.late_window_stream(spark, stamped, out, ck), 300)
    sink = read_batches(spark, out).where("sensor_id != 'end'")
    table_in = L.with_watermark(spark.createDataFrame(rows[:-1], SCHEMAS["readings"]), "seq", "ts_ms", 3000)
    fired = L.window_with_lateness(table_in, ["sensor_id"], "seq", "ts_ms", "watermark_ms", "temperature")
    def firing(r):
        return (r["sensor_id"], r["window_start_ms"], -1 if r["trigger"] is None else r["trigger"],
                r["value_sum"], r["rows"], r["last_time"])

    want = sorted(firing(r) for r in fired.collect())
    got = sorted(firing(r) for r in sink.where("kind = 'firing'").collect())
    assert got == want
    side = sorted(r["seq"] for r in L.late_rows(table_in, "ts_ms", "watermark_ms").collect())
    assert sorted(r["row_order"] for r in sink.where("kind = 'late_row'").collect()) == side and side


@pytest.mark.parametrize("arrive", ["before", "between", "after"])
def test_action_patterns_whenever_rules_arrive(spark, tmp_path, arrive):
    rnd = random.Random(9)
    acts = [(i * 3, f"u{rnd.randrange(4)}", rnd.choice(["login", "pay", "view", "buy", None, "Pay"]), 0)
            for i in range(1, 200)]
    rules = [(1, "login", "pay", 30), (2, "view", "buy", 200), (3, "login", "pay", 400)]
    a_src, r_src, alerts = (str(tmp_path / n) for n in ("actions", "rules", "alerts"))

    def run():
        await_done(J.action_pattern_stream(spark, a_src, r_src, str(tmp_path / "log"), alerts, str(tmp_path / "ck"), 1))

    # The rule of the middle comes last, so the one before it was in force for too long until then.
    steps = {"before": [rules, acts], "between": [acts[:90], rules[::2], acts[90:], rules[1:2]], "after": [acts, rules[::2], rules[1:2]]}
    os.makedirs(a_src)
    for n, rows in enumerate(steps[arrive]):
        schema, root = (SCHEMAS["action_rules"], r_src) if rows[0] in rules else (SCHEMAS["user_actions"], a_src)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(root)
        run()
    table = match_pattern(spark.createDataFrame(acts, SCHEMAS["user_actions"]),
                          spark.createDataFrame(rules, SCHEMAS["action_rules"]))
    want = sorted((r["user_id"], r["rule_id"], r["second_order"]) for r in table.collect())
    got = sorted((r["user_id"], r["rule_id"], r["second_action_id"]) for r in J.alerts_of(spark.read.parquet(alerts)).collect())
    assert got == want and len(want) > 0


def test_sensor_line_ingest_stream(spark, tmp_path):
    # Made-up raw lines, some malformed.
    values = ["s1,1,1.5", "bad", None, "s2, 2 ,NaN", "s3,x,1", "s1,3,2", "", "s4,4,-1.25,extra"] * 5
    rows = [(i + 1, "sock-1", None, v) for i, v in enumerate(values)]
    src = write_files(spark, rows, SCHEMAS["sensor_lines"], str(tmp_path / "src"), 7)
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    await_done(J.sensor_line_ingest_stream(spark, src, good, bad, str(tmp_path / "ck"), files_per_trigger=2))
    table = parsed_only(parse_readings(spark.createDataFrame(rows, SCHEMAS["sensor_lines"])))
    got = read_batches(spark, good)
    assert sorted(map(str, got.collect())) == sorted(map(str, table.collect()))
    assert got.count() + read_batches(spark, bad).count() == len(rows)


def test_late_rows_count_in_periodic_table_form(spark):
    rows = [(1, "a", 50_000), (2, "a", 1000), (3, "b", 90_000), (4, "a", 2000)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, ts_ms long")
    wm = L.with_watermark(df, "seq", "ts_ms", 0)
    got = sorted(tuple(r) for r in L.periodic_count(wm, "sensor_id", "seq", "ts_ms", "watermark_ms").collect())
    assert got == sorted(periodic_count_model([(r[1], r[0], r[2], r[3]) for r in wm.select(
        "seq", "sensor_id", "ts_ms", "watermark_ms").collect()], 10_000))
    assert F is not None
