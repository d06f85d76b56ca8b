"""Window jobs, record alerts and stopped jobs on made-up live readings, against SQL over all of them."""

import datetime as dt
import glob
import os
import random

import pytest

from oracle import assert_same
from streams import write_files
from tidemark.plans.readings import COUNT_WINDOW_ALL_MIN_SQL
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import history as H
from tidemark.streaming import jobs as J
from tidemark.streaming.io import await_done, read_batches

START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _readings(n=240):
    """Late readings, a gateway that starts late, missing temperatures and ties."""
    rnd, out = random.Random(6), []
    for i in range(n):
        at = i * 700 - rnd.choice([0, 0, 0, rnd.randint(1000, 30_000)])
        out.append((
            i * 3 + 1, rnd.choice("aab"), int(START.timestamp() * 1000) + at, rnd.choice([None, float("nan"), *(float(t + i // 50) for t in range(12))]),
            "east" if i > 60 and rnd.random() < 0.4 else "north", START + dt.timedelta(milliseconds=i * 900),
        ))
    return out


def _end(channels):
    """Readings from 2100 that close all windows."""
    end = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    return [(10**6 + i, "end", int(end.timestamp() * 1000), 0.0, c, end) for i, c in enumerate(channels)]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """The folder of one table with all readings."""
    root = tmp_path_factory.mktemp("table")
    spark.createDataFrame(_readings(), SCHEMAS["readings"]).coalesce(1).write.parquet(str(root / "staged"))
    os.rename(glob.glob(str(root / "staged" / "part-*"))[0], root / "readings.parquet")
    return str(root)


def _live(spark, tmp_path, per_file, run, channels=()):
    """Calls ``run`` after a part of the readings has landed, and again after the rest."""
    rows = _readings()
    src = write_files(spark, rows[:133], SCHEMAS["readings"], str(tmp_path / "live"), per_file)
    run(src)
    write_files(spark, rows[133:] + _end(channels), SCHEMAS["readings"], src, per_file)
    run(src)


def _paths(tmp_path, *names):
    return [str(tmp_path / n) for n in names]


def test_job_that_starts_with_history(spark, tmp_path, table):
    rows, (out, ck) = _readings(), _paths(tmp_path, "out", "ck")
    # Few readings, so that some of the second half are records.
    history = spark.createDataFrame(rows[:120], SCHEMAS["readings"])
    src = str(tmp_path / "live")
    for part in (rows[120:170], rows[170:]):
        write_files(spark, part, SCHEMAS["readings"], src, 20)
        await_done(H.record_alert_stream(spark, history, src, out, ck, files_per_trigger=1))
    assert_same(read_batches(spark, out), table, H.STREAM_RECORD_ALERTS_SQL)
    best, want = {}, []
    for seq, sensor, _, t, _, _ in rows:
        if t is not None and t == t:
            if sensor in best and t > best[sensor][0] and seq > rows[119][0]:
                want.append((seq, sensor, t, *best[sensor]))
            best[sensor] = max(best.get(sensor, (t, seq)), (t, seq), key=lambda b: (b[0], -b[1]))
    assert sorted(map(tuple, read_batches(spark, out).collect())) == want


def test_state_of_a_stopped_job(spark, tmp_path, table):
    out, ck = _paths(tmp_path, "out", "ck")

    def run(src):
        await_done(J.count_window_stream(spark, src, out, ck, files_per_trigger=1))
        H.count_window_state(spark, ck).collect()  # looking changes nothing for the next run

    _live(spark, tmp_path, 70, run)
    assert_same(H.count_window_state(spark, ck), table, H.STOPPED_JOB_STATE_SQL)
