"""Jobs over the sensor ``readings`` table: windows, running aggregates, projections.

Each job takes a session and the folder that holds the tables and returns a
DataFrame; nothing is collected. Arrival order is ``seq``; event time is
``ts_ms`` (epoch milliseconds, UTC). Readings whose temperature is null or
NaN are left out of every job that sums or compares temperatures.

Beside each job that has one sits its reference SQL (DuckDB dialect, over
views named after the tables) used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import is_number, ms_to_timestamp
from tidemark.operators import running as R
from tidemark.operators import windows as W
from tidemark.operators.transforms import split_explode
from tidemark.sources.tables import load_table


def readings(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """All readings; only ``columns`` if any are named."""
    return load_table(spark, base_dir, "readings").select(*columns or "*")


def valid_readings(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Readings with a real (non-null, non-NaN) temperature; only ``columns`` if any are named."""
    return readings(spark, base_dir).where(is_number("temperature")).select(*columns or "*")


#: What the ordered scans over sensors need of a reading.
_TYPED = ("seq", "sensor_id", "ts_ms", "temperature")


def _window_sums() -> dict:
    return {
        "temperature_sum": F.sum("temperature"),
        "readings": F.count(F.lit(1)),
        "last_ts_ms": F.max_by("ts_ms", "seq"),
    }


# ---------------------------------------------------------------- time windows


def daily_sensor_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total temperature per sensor per UTC day, with the event time of the
    day's last reading to arrive."""
    return W.tumbling_window(
        valid_readings(spark, base_dir), "sensor_id", "ts_ms", _window_sums(), "1 day"
    )


DAILY_SENSOR_TOTALS_SQL = """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 86400000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS readings,
       arg_max(ts_ms, seq) AS last_ts_ms
FROM (SELECT *, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS ws
      FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
GROUP BY sensor_id, ws
"""


def tumbling_window_sums(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Temperature sums per sensor in epoch-aligned event-time windows."""
    return W.tumbling_window(
        valid_readings(spark, base_dir), "sensor_id", "ts_ms", _window_sums(), size
    )


TUMBLING_WINDOW_SUMS_SQL = """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS readings,
       arg_max(ts_ms, seq) AS last_ts_ms
FROM (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws
      FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
GROUP BY sensor_id, ws
"""


def sliding_window_sums(
    spark: SparkSession, base_dir: str, size: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Temperature sums per sensor in event-time windows of ``size`` every ``slide``."""
    return W.sliding_window(
        valid_readings(spark, base_dir), "sensor_id", "ts_ms", _window_sums(), size, slide
    )


SLIDING_WINDOW_SUMS_SQL = """
WITH r AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS s0
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
x AS (SELECT *, s0 AS ws FROM r UNION ALL SELECT *, s0 - 5000 AS ws FROM r)
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS readings,
       arg_max(ts_ms, seq) AS last_ts_ms
FROM x GROUP BY sensor_id, ws
"""


def session_window_sums(spark: SparkSession, base_dir: str, gap: str = "10 seconds") -> DataFrame:
    """Temperature sums per sensor over sessions that end after ``gap`` without a reading."""
    measures = {
        "temperature_sum": (F.sum("temperature"), "sum"),
        "readings": (F.count(F.lit(1)), "sum"),
        "__last_seq": (F.max("seq"), "max"),
        "last_ts_ms": (F.max_by("ts_ms", "seq"), "max_by:__last_seq"),
    }
    out = W.session_window(
        valid_readings(spark, base_dir), "sensor_id", "ts_ms", "seq", measures, gap
    )
    return out.select("sensor_id", "window_start", "window_end", "temperature_sum", "readings", "last_ts_ms")


SESSION_WINDOW_SUMS_SQL = """
WITH r AS (SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
m AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w > 10000 OR lag(ts_ms) OVER w IS NULL
                     THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq)),
s AS (SELECT *, sum(new) OVER (PARTITION BY sensor_id ORDER BY ts_ms, seq
                               ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT sensor_id, epoch_ms(min(ts_ms)) AS window_start, epoch_ms(max(ts_ms) + 10000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS readings,
       arg_max(ts_ms, seq) AS last_ts_ms
FROM s GROUP BY sensor_id, sid
"""


def processing_time_window_sums(
    spark: SparkSession, base_dir: str, size: str = "5 seconds"
) -> DataFrame:
    """Temperature sums per sensor in windows of arrival time (``received_at``)."""
    return W.arrival_window(
        valid_readings(spark, base_dir), "sensor_id", "received_at",
        {
            "temperature_sum": F.sum("temperature"),
            "readings": F.count(F.lit(1)),
            "first_ts_ms": F.min_by("ts_ms", "seq"),
        },
        size,
    )


PROCESSING_TIME_WINDOW_SUMS_SQL = """
WITH r AS (SELECT *, epoch_us(received_at) AS us FROM readings
           WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT sensor_id, make_timestamp(us - ((us % 5000000) + 5000000) % 5000000) AS window_start,
       make_timestamp(us - ((us % 5000000) + 5000000) % 5000000 + 5000000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS readings,
       arg_min(ts_ms, seq) AS first_ts_ms
FROM r GROUP BY sensor_id, us - ((us % 5000000) + 5000000) % 5000000
"""


def window_event_count(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Readings per sensor in floor-aligned event-time windows; every row counts."""
    return W.tumbling_window(
        readings(spark, base_dir), "sensor_id", "ts_ms", {"readings": F.count(F.lit(1))}, size
    )


WINDOW_EVENT_COUNT_SQL = """
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end,
       count(*) AS readings
FROM (SELECT *, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws FROM readings)
GROUP BY sensor_id, ws
"""


# --------------------------------------------------------------- count windows


def _count_group_aggs() -> dict:
    return {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "temperature_sum": F.sum("temperature"),
        "last_ts_ms": F.max_by("ts_ms", "seq"),
    }


def count_window_sums(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per sensor, sums over every ``n`` consecutive readings; a short tail emits nothing."""
    out = W.count_window(valid_readings(spark, base_dir, *_TYPED), "sensor_id", "seq", _count_group_aggs(), n)
    return out.select("sensor_id", "group_no", "first_seq", "last_seq", "temperature_sum", "last_ts_ms")


COUNT_WINDOW_SUMS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS rn
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT sensor_id, (rn - 1) // 5 + 1 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(temperature) AS temperature_sum, arg_max(ts_ms, seq) AS last_ts_ms
FROM r GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5
"""


def global_window_pairs(spark: SparkSession, base_dir: str, every: int = 2) -> DataFrame:
    """One endless window per sensor, fired and emptied every ``every`` readings."""
    return count_window_sums(spark, base_dir, every)


GLOBAL_WINDOW_PAIRS_SQL = COUNT_WINDOW_SUMS_SQL.replace("// 5", "// 2").replace("= 5", "= 2")


def sliding_count_window_sums(
    spark: SparkSession, base_dir: str, size: int = 5, slide: int = 3
) -> DataFrame:
    """Per sensor, at every ``slide``-th reading, the sum of the last ``size`` readings."""
    out = W.sliding_count_window(
        valid_readings(spark, base_dir, *_TYPED), "sensor_id", "seq",
        {
            "fire_seq": F.max_by("seq", "__rn"),
            "temperature_sum": F.sum("temperature"),
            "readings": F.count(F.lit(1)),
            "last_ts_ms": F.max_by("ts_ms", "__rn"),
        },
        size, slide,
    )
    return out.select("sensor_id", "fire_seq", "temperature_sum", "readings", "last_ts_ms")


SLIDING_COUNT_WINDOW_SUMS_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS k,
                  sum(temperature) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s,
                  count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
           WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT sensor_id, seq AS fire_seq, s AS temperature_sum, c AS readings, ts_ms AS last_ts_ms
FROM r WHERE k % 3 = 0
"""


def count_window_all_min(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Lowest temperature in every ``n`` consecutive readings in global arrival order."""
    out = W.count_window(
        valid_readings(spark, base_dir, "seq", "temperature"), None, "seq",
        {"first_seq": F.min("seq"), "last_seq": F.max("seq"), "min_temperature": F.min("temperature")},
        n,
    )
    return out.select("group_no", "first_seq", "last_seq", "min_temperature")


COUNT_WINDOW_ALL_MIN_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT (rn - 1) // 5 + 1 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       min(temperature) AS min_temperature
FROM r GROUP BY (rn - 1) // 5 HAVING count(*) = 5
"""


# ----------------------------------------------------------- running aggregates


def _running_fold(spark, base_dir, fn) -> DataFrame:
    out = fn(valid_readings(spark, base_dir, *_TYPED), "sensor_id", "seq", "temperature", keep_first=["ts_ms"])
    return out.select("seq", "sensor_id", "ts_ms", "temperature")


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running temperature sum per sensor; ts_ms stays the sensor's first reading's."""
    return _running_fold(spark, base_dir, R.running_sum)


def running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running temperature minimum per sensor; ts_ms stays the first reading's."""
    return _running_fold(spark, base_dir, R.running_min)


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running temperature maximum per sensor; ts_ms stays the first reading's."""
    return _running_fold(spark, base_dir, R.running_max)


_RUNNING_FOLD_SQL = """
SELECT seq, sensor_id, first_value(ts_ms) OVER w AS ts_ms,
       {fn}(temperature) OVER (w ROWS UNBOUNDED PRECEDING) AS temperature
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""
RUNNING_SUM_SQL = _RUNNING_FOLD_SQL.format(fn="sum")
RUNNING_MIN_SQL = _RUNNING_FOLD_SQL.format(fn="min")
RUNNING_MAX_SQL = _RUNNING_FOLD_SQL.format(fn="max")


def _running_best(spark, base_dir, fn) -> DataFrame:
    out = fn(valid_readings(spark, base_dir, *_TYPED), "sensor_id", "seq", "temperature",
             ["seq", "ts_ms", "temperature"])
    return out.select(
        "seq", "sensor_id", F.col("best.seq").alias("best_seq"),
        F.col("best.ts_ms").alias("ts_ms"), F.col("best.temperature").alias("temperature"),
    )


def running_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's coldest reading so far; the earliest wins a tie."""
    return _running_best(spark, base_dir, R.running_min_by)


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's hottest reading so far; the earliest wins a tie."""
    return _running_best(spark, base_dir, R.running_max_by)


def running_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading, the sensor's hottest reading so far; the latest wins a tie."""
    return _running_best(spark, base_dir, R.running_peak)


_RUNNING_BEST_SQL = """
WITH r AS (SELECT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
b AS (SELECT seq, sensor_id, {agg}(struct_pack(t := temperature, k := {tie}, s := seq, ts := ts_ms))
             OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best FROM r)
SELECT seq, sensor_id, best.s AS best_seq, best.ts AS ts_ms, best.t AS temperature FROM b
"""
RUNNING_MIN_BY_SQL = _RUNNING_BEST_SQL.format(agg="min", tie="seq")
RUNNING_MAX_BY_SQL = _RUNNING_BEST_SQL.format(agg="max", tie="-seq")
RUNNING_PEAK_SQL = _RUNNING_BEST_SQL.format(agg="max", tie="seq")


def running_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean temperature per sensor."""
    out = R.running_avg(valid_readings(spark, base_dir, "seq", "sensor_id", "temperature"), "sensor_id", "seq", "temperature",
                        out="avg_temperature")
    return out.select("seq", "sensor_id", "avg_temperature")


RUNNING_AVG_SQL = """
SELECT seq, sensor_id,
       avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
         AS avg_temperature
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
"""


def running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of every reading per sensor."""
    out = R.running_count(readings(spark, base_dir, "seq", "sensor_id"), "sensor_id", "seq", out="readings_so_far")
    return out.select("seq", "sensor_id", "readings_so_far")


RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS readings_so_far
FROM readings
"""


def running_reduce_demo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The non-associative running fold: first time + 3 per step, own value + 1."""
    out = R.running_reduce_demo(valid_readings(spark, base_dir, *_TYPED), "sensor_id", "seq", "ts_ms", "temperature")
    return out.select("seq", "sensor_id", "ts_ms", "temperature")


RUNNING_REDUCE_DEMO_SQL = """
WITH r AS (SELECT *, row_number() OVER w AS n, first_value(ts_ms) OVER w AS t0
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
           WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT seq, sensor_id,
       CASE WHEN n = 1 THEN ts_ms ELSE t0 + 3 * (n - 1) END AS ts_ms,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 1 END AS temperature
FROM r
"""


def previous_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the previous reading of the same sensor (null at the first)."""
    out = R.previous_row(readings(spark, base_dir, *_TYPED), "sensor_id", "seq",
                         ["seq", "ts_ms", "temperature"], out="prev")
    return out.select(
        "seq", "sensor_id", F.col("prev.seq").alias("prev_seq"),
        F.col("prev.ts_ms").alias("prev_ts_ms"), F.col("prev.temperature").alias("prev_temperature"),
    )


PREVIOUS_READING_SQL = """
SELECT seq, sensor_id, lag(seq) OVER w AS prev_seq, lag(ts_ms) OVER w AS prev_ts_ms,
       lag(temperature) OVER w AS prev_temperature
FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""


# ------------------------------------------------------ projections and filters


def assign_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading with its event time as a UTC timestamp (millisecond precision)."""
    return readings(spark, base_dir).select(
        "seq", "sensor_id", ms_to_timestamp("ts_ms").alias("event_time"), "temperature"
    )


ASSIGN_EVENT_TIME_SQL = """
SELECT seq, sensor_id, epoch_ms(ts_ms) AS event_time, temperature FROM readings
"""


def reading_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reading: the sensor id and the temperature raised by ten."""
    return readings(spark, base_dir).select(
        "seq", "sensor_id", (F.col("temperature") + F.lit(10.0)).alias("temperature_plus_10")
    )


READING_PROJECTION_SQL = """
SELECT seq, sensor_id, temperature + 10 AS temperature_plus_10 FROM readings
"""


def hot_readings_filter(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Readings strictly above ``threshold``; null and NaN never pass."""
    t = F.col("temperature")
    return readings(spark, base_dir).where(is_number(t) & (t > F.lit(threshold)))


HOT_READINGS_FILTER_SQL = """
SELECT * FROM readings WHERE temperature > 30 AND NOT isnan(temperature)
"""


def split_sensor_ids(spark: SparkSession, base_dir: str, sep: str = "_") -> DataFrame:
    """One row per fragment of each sensor id split at ``sep``."""
    return split_explode(readings(spark, base_dir), "sensor_id", sep).select(
        "seq", "pos", "fragment"
    )


SPLIT_SENSOR_IDS_SQL = """
WITH p AS (SELECT seq, string_split(regexp_replace(sensor_id, '_+$', ''), '_') AS parts
           FROM readings WHERE regexp_replace(sensor_id, '_+$', '') <> '')
SELECT seq, CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos, unnest(parts) AS fragment
FROM p
"""


# ------------------------------------------------------------------ generator


def generate_readings(
    spark: SparkSession, base_dir: str, ticks: int = 1000, seed: int = 0,
    start_ms: int = 1_769_904_000_000,
) -> DataFrame:
    """A repeatable synthetic replay: every sensor of ``readings``, ``ticks`` steps of 100 ms."""
    from tidemark.sources.generate import generate_readings as gen

    return gen(readings(spark, base_dir), ticks=ticks, seed=seed, start_ms=start_ms)
