"""Stateful jobs and tables: begin a stream with a table's history, and read a stopped job's state as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import is_number
from tidemark.operators.scan import Prefix, keyed_prefix
from tidemark.session import ROCKSDB_PROVIDER
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.io import read_parquet_stream, start_tables_once, with_rest


def record_alert_stream(
    spark: SparkSession, history: DataFrame, source: str, out_path: str, checkpoint: str, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Readings that are higher than all earlier ones of their sensor, in ``history`` or live.

    ``history`` is a table of readings, all earlier than the live ones. Its
    records become the state that the job begins with; only a new checkpoint
    looks at it. Readings without a temperature play no part.
    """
    rows = read_parquet_stream(spark, source, SCHEMAS["readings"], files_per_trigger).where(is_number("temperature"))
    record = Prefix("max", F.struct("temperature", (-F.col("seq")).alias("at")), inclusive=False)

    def step(batch: DataFrame, records: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        before = _records(history.where(is_number("temperature"))) if records is None else records
        known = with_rest(batch, before)
        found = keyed_prefix(known, ["sensor_id"], "seq", {"record": record}).where("is_new and temperature > record.temperature")
        return found.select(
            "seq", "sensor_id", "temperature", F.col("record.temperature").alias("previous_record"),
            (-F.col("record.at")).alias("previous_seq"),
        ), _records(known)

    return start_tables_once(rows.select("seq", "sensor_id", "temperature"), out_path, checkpoint, step)


def _records(rows: DataFrame) -> DataFrame:
    """The first of each sensor's highest readings."""
    best = F.max(F.struct("temperature", (-F.col("seq")).alias("at"))).alias("best")
    return rows.groupBy("sensor_id").agg(best).select((-F.col("best.at")).alias("seq"), "sensor_id", "best.temperature")


#: What ``record_alert_stream`` has written when the first half of all readings is its history.
STREAM_RECORD_ALERTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) > (SELECT count(*) // 2 FROM readings) AS live FROM readings),
p AS (SELECT *, max(temperature) OVER w AS previous_record,
             -struct_extract(max({'t': temperature, 's': -seq}) OVER w, 's') AS previous_seq
      FROM r WHERE temperature IS NOT NULL AND NOT isnan(temperature)
      WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, sensor_id, temperature, previous_record, previous_seq FROM p WHERE live AND temperature > previous_record
"""


def state_of(spark: SparkSession, checkpoint: str, variable: str) -> DataFrame:
    """A state variable of a stopped job's processor: ``key`` and ``value``, a row for each key. Nothing is changed."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB_PROVIDER)
    try:
        return spark.read.format("statestore").option("stateVarName", variable).load(checkpoint).select("key", "value")
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def count_window_state(spark: SparkSession, checkpoint: str, n: int = 5) -> DataFrame:
    """What a stopped ``jobs.count_window_stream`` of size ``n`` holds for each sensor.

    ``readings`` is how many it has counted, ``pending`` how many of them are
    in no result yet, and ``pending_sum`` the sum of these.
    """
    group = state_of(spark, checkpoint, "group").select("key.*", "value.*")
    return group.toDF("sensor_id", *group.columns[1:]).select(
        "sensor_id", ((F.col("no") - 1) * n + F.col("n")).alias("readings"), F.col("n").alias("pending"),
        F.when(F.col("n") > 0, F.col("total")).otherwise(0.0).alias("pending_sum"),
    )


#: What ``count_window_state`` finds once all readings have come.
STOPPED_JOB_STATE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS no, count(*) OVER (PARTITION BY sensor_id) AS n
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT sensor_id, max(n) AS readings, max(n) % 5 AS pending,
       coalesce(sum(temperature) FILTER (no > n - n % 5), 0) AS pending_sum
FROM r GROUP BY sensor_id
"""
