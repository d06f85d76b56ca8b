"""Structured Streaming forms of the stateful jobs.

Every job reads an append-only source folder, keeps its state under
``checkpoint`` (as tables, or in Spark's state store), and writes through an exactly-once sink, so a stopped or failed job restarted
with the same checkpoint continues without losing or repeating output.
Sources must deliver rows in arrival order across micro-batches (files are
taken oldest first); within a micro-batch, processors sort by order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import floor_to, is_number, ms_to_timestamp, to_ms
from tidemark.operators.alerts import fraud_alerts, recent_history
from tidemark.operators.joins import rules_in_force
from tidemark.operators.lateness import late_rows, window_with_lateness
from tidemark.operators.scan import Prefix, keyed_prefix
from tidemark.operators.udfs import ConnectedInputs, KeyedProcessor
from tidemark.plans.equipment import SINK_COLUMNS
from tidemark.plans.gates import GATE_SCHEMA, in_out_pairs
from tidemark.plans.text import count_words
from tidemark.plans.user_functions import REFUND_SCHEMA, RefundMatcher
from tidemark.sources.csv_days import read_day_stream
from tidemark.sources.jdbc import upsert_jdbc
from tidemark.sources.lines import parse_readings
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import processors as P
from tidemark.streaming.watermarks import stamp_watermarks
from tidemark.streaming.io import (
    batch_writer,
    earlier_rest,
    keep_rest,
    last_rows,
    read_parquet_stream,
    require_own_sink,
    start_batches_once,
    start_file_sink,
    start_tables_once,
    with_rest,
)


def _readings_stream(spark: SparkSession, source: str, files_per_trigger: int | None) -> DataFrame:
    return read_parquet_stream(spark, source, SCHEMAS["readings"], files_per_trigger)


def _with_event_watermark(df: DataFrame, time_ms: str, delay: str = "0 seconds") -> DataFrame:
    """Attach a watermark on the event time and keep the time as a long only,
    so stateful processors still receive late rows while timers fire."""
    return df.withColumn("__et", ms_to_timestamp(time_ms)).withWatermark("__et", delay).drop("__et")


def jump_alert_stream(
    spark: SparkSession, source: str, alerts_path: str, checkpoint: str,
    threshold: float = 1.7, initial: float = 0.0, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Jump alerts over a readings stream into a batch-keyed alert table."""
    rows = _readings_stream(spark, source, files_per_trigger).where(is_number("temperature"))
    alerts = P.packed(rows.select("seq", "sensor_id", "temperature"), "sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        P.JumpAlertProcessor("sensor_id", "seq", "temperature", threshold, initial),
        "seq long, sensor_id string, temperature double, difference double",
        "Append", "None",
    )
    return start_batches_once(alerts, alerts_path, checkpoint)


def keyed_process_stream(
    first: DataFrame, other: DataFrame, key: str, order: str, clock: str, processor_factory: Callable[[], KeyedProcessor],
    schema: str, out_path: str, checkpoint: str,
) -> StreamingQuery:
    """``keyed_process`` over two streams, with the result of its table form for any batch split.

    ``order`` holds whole numbers above 0 that rise along each stream. A row is
    handled once both streams have passed its number, so the end of a finite
    replay needs a later row in either stream.
    """
    streams = [df.withColumn("__et", ms_to_timestamp(order)).withWatermark("__et", "0 seconds").drop("__et") for df in (first, other)]
    inputs = ConnectedInputs(key, order, clock, *streams)
    columns = first.sparkSession.createDataFrame([], schema).columns
    out = inputs.rows.groupBy("key").transformWithState(
        P.ConnectedProcessor(processor_factory, inputs.names, columns), schema, "Append", "EventTime"
    )
    return start_batches_once(out, out_path, checkpoint)


def refund_stream(
    spark: SparkSession, purchases_source: str, refunds_source: str, out_path: str, checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Every refund with the purchase that it belongs to, from a stream of purchases and one of refunds.

    Both have the columns of transactions, without copies.
    """
    streams = [read_parquet_stream(spark, s, SCHEMAS["transactions"], files_per_trigger) for s in (purchases_source, refunds_source)]
    return keyed_process_stream(
        *streams, "account_id", "txn_id", "ts_ms", RefundMatcher, REFUND_SCHEMA, out_path, checkpoint
    )


def running_stats_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """For every reading, its sensor's count, sum, extremes, mean and peak so far."""
    rows = _readings_stream(spark, source, files_per_trigger).where(is_number("temperature"))
    t = F.col("temperature")
    figures = rows.select(
        "seq", "sensor_id", F.lit(1).cast("long").alias("readings"), t.alias("temperature_sum"), t.alias("min_temperature"),
        F.struct(t.alias("high"), "seq").alias("peak"),
    )
    merged = {"readings": "sum", "temperature_sum": "sum", "min_temperature": "min", "peak": "max"}

    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        known = with_rest(batch, before)
        running = keyed_prefix(known, ["sensor_id"], "seq", {c: Prefix(kind, F.col(c)) for c, kind in merged.items()})
        found = running.where("is_new").select(
            "seq", "sensor_id", "readings", "temperature_sum", "min_temperature", F.col("peak.high").alias("max_temperature"),
            (F.col("temperature_sum") / F.col("readings")).alias("avg_temperature"), F.col("peak.seq").alias("peak_seq"),
        )
        return found, last_rows(running, "sensor_id", "seq")

    return start_tables_once(figures, out_path, checkpoint, step)


#: What ``running_stats_stream`` has written once all readings have come.
RUNNING_STATS_SQL = """
SELECT seq, sensor_id, count(*) OVER w AS readings, sum(temperature) OVER w AS temperature_sum,
       min(temperature) OVER w AS min_temperature, max(temperature) OVER w AS max_temperature,
       avg(temperature) OVER w AS avg_temperature,
       struct_extract(max({'t': temperature, 'seq': seq}) OVER w, 'seq') AS peak_seq
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""


def count_window_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, n: int = 5, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sums of every ``n`` consecutive readings of a sensor, written when the last arrives."""
    rows = _readings_stream(spark, source, files_per_trigger).where(is_number("temperature"))
    out = P.packed(rows.select("seq", "sensor_id", "ts_ms", "temperature"), "sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        P.CountWindowProcessor("sensor_id", "seq", "ts_ms", "temperature", n),
        "sensor_id string, group_no long, first_seq long, last_seq long, temperature_sum double, last_ts_ms long",
        "Append", "None",
    )
    return start_batches_once(out, out_path, checkpoint)


def sliding_count_window_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, size: int = 5, slide: int = 3,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The sum of a sensor's last ``size`` readings each time ``slide`` more have arrived."""
    rows = _readings_stream(spark, source, files_per_trigger).where(is_number("temperature"))
    out = P.packed(rows.select("seq", "sensor_id", "ts_ms", "temperature"), "sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        P.SlidingCountWindowProcessor("sensor_id", "seq", "ts_ms", "temperature", size, slide),
        "sensor_id string, fire_seq long, temperature_sum double, readings long, last_ts_ms long", "Append", "None",
    )
    return start_batches_once(out, out_path, checkpoint)


def exceedance_batch_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, threshold: float = 1.8, n: int = 3,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """A sensor's readings above ``threshold``, handed over as a list each time ``n`` have come together."""
    above = is_number("temperature") & (F.col("temperature") > threshold)
    rows = _readings_stream(spark, source, files_per_trigger).where(above)
    entry = ("seq", "ts_ms", "temperature")
    out = P.packed(rows.select("sensor_id", *entry), "sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        P.BatchingProcessor("sensor_id", *entry, n),
        "sensor_id string, batch_no long, seq array<long>, ts_ms array<long>, temperature array<double>", "Append", "None",
    )
    return start_batches_once(
        out.select("sensor_id", "batch_no", F.arrays_zip(*entry).alias("readings")), out_path, checkpoint
    )


def recent_history_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, ttl: int | str = "4 seconds",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """For every reading, its sensor's readings of the last ``ttl`` of the arrival clock, which never goes back."""
    rows = _readings_stream(spark, source, files_per_trigger).select("seq", "sensor_id", "received_at")
    since = F.col("latest") - F.expr(f"INTERVAL {to_ms(ttl) * 1000} MICROSECONDS")

    def step(batch: DataFrame, live: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        known = with_rest(batch, live)
        clocked = keyed_prefix(known, ["sensor_id"], "seq", {"received_at": Prefix("max", F.col("received_at"))})
        found = recent_history(clocked, "sensor_id", "seq", "received_at", ttl, rising=True)
        # The first reading that has not expired has set the clock that later ones see.
        latest = known.groupBy("sensor_id").agg(F.max("received_at").alias("latest"))
        first = known.join(latest, "sensor_id").where(F.col("received_at") > since).groupBy("sensor_id").agg(F.min("seq").alias("first"))
        rest = known.join(first, "sensor_id").where("seq >= first").select("seq", "sensor_id", "received_at")
        return found.where("is_new").select("seq", "sensor_id", "history"), rest

    return start_tables_once(rows, out_path, checkpoint, step)


#: What ``recent_history_stream`` has written once all readings have come.
RECENT_HISTORY_STREAM_SQL = """
WITH c AS (SELECT seq, sensor_id, max(epoch_us(received_at)) OVER (PARTITION BY sensor_id ORDER BY seq) AS clock
           FROM readings)
SELECT seq, sensor_id,
       list_sort(list_filter(list(seq) OVER (PARTITION BY sensor_id ORDER BY clock
                                             RANGE BETWEEN 3999999 PRECEDING AND CURRENT ROW),
                             lambda q: q <= seq)) AS history
FROM c
"""


def word_count_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, size: str = "5 seconds",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Words of arriving lines per window of their arrival; see ``word_counts_of`` for the totals.

    Each micro-batch writes its own counts under its batch id, so lines may
    come in any order, nothing is counted twice and no state is kept.
    """
    require_own_sink(spark, checkpoint, out_path)
    lines = read_parquet_stream(spark, source, SCHEMAS["message_lines"], files_per_trigger)
    write = batch_writer(out_path)
    counted = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write(count_words(batch, size), batch_id)
    )
    return counted.trigger(availableNow=True).start()


def word_counts_of(batches: DataFrame) -> DataFrame:
    """One row per window and word from what ``word_count_stream`` wrote."""
    return batches.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


def running_concat_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per equipment id, the running concatenation of description1, resumable."""
    rows = read_parquet_stream(spark, source, SCHEMAS["equipment_rows"], files_per_trigger)
    out = (
        rows.where(F.col("description1").isNotNull())
        .select("row_id", "id", "description1")
        .groupBy("id")
        .transformWithStateInPandas(
            P.RunningConcatProcessor("id", "row_id", "description1"),
            "row_id long, id long, history string", "Append", "None",
        )
    )
    return start_batches_once(out, out_path, checkpoint, available_now)


def periodic_count_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    period: str = "10 seconds", files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-sensor periodic counts fired by event-time timers; late rows count.

    ``source`` holds readings with their per-row ``watermark_ms`` (see
    ``stamped_readings_stage``); each row checks its sensor's deadline
    against its own watermark, so the result does not depend on the batch
    split. Timers close deadlines of sensors that get no further rows.
    """
    rows = _with_event_watermark(
        read_parquet_stream(spark, source, STAMPED_SCHEMA, files_per_trigger)
        .select("seq", "sensor_id", "ts_ms", "watermark_ms"),
        "ts_ms",
    )
    out = P.packed(rows, "sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        P.PeriodicCountProcessor("sensor_id", "seq", "ts_ms", to_ms(period), watermark="watermark_ms"),
        "sensor_id string, timer_ms long, readings long", "Append", "EventTime",
    )
    return start_batches_once(out, out_path, checkpoint)


STAMPED_SCHEMA = "seq bigint, sensor_id string, ts_ms bigint, temperature double, watermark_ms bigint"


def stamped_readings_stage(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, delay: int | str = 0,
    valid_only: bool = False, drop_closed_window: int | str | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """First stage of the watermark-exact jobs: readings stamped with the
    watermark each saw. ``valid_only`` keeps real temperatures only (the
    watermark then runs over those rows); ``drop_closed_window`` drops a row
    whose tumbling window of that size had closed (``end - 1 <= wm``)."""
    rows = _readings_stream(spark, source, files_per_trigger).select("seq", "sensor_id", "ts_ms", "temperature")
    if valid_only:
        rows = rows.where(is_number("temperature"))
    keep = None
    if drop_closed_window is not None:
        size = to_ms(drop_closed_window)

        def keep(stamped: DataFrame) -> DataFrame:
            t = F.col("ts_ms")
            end = t - F.pmod(t, F.lit(size)) + F.lit(size)
            return stamped.where(F.col("watermark_ms").isNull() | (end - 1 > F.col("watermark_ms")))

    return stamp_watermarks(rows, "seq", "ts_ms", out_path, checkpoint, delay, keep)


def adjacent_pairs(actions: DataFrame) -> DataFrame:
    """Every pair of adjacent actions of a user whose second one is new (``is_new``)."""
    first = Prefix("prev", F.struct("action_id", "action"))
    return keyed_prefix(actions, ["user_id"], "action_id", {"first": first}).where("is_new and first is not null").select(
        "user_id", F.col("first.action_id").alias("first_order"), F.col("action_id").alias("second_order"),
        F.col("first.action").alias("first_value"), F.col("action").alias("second_value"),
    )


def match_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs that equal the pair of the rule in force at the second action.

    Rules join by their two actions, so any number of them will do.
    """
    ranged = rules_in_force(rules)
    cond = (
        (F.col("first_value") == F.col("action1")) & (F.col("second_value") == F.col("action2"))
        & (F.col("valid_from") <= F.col("second_order"))
        & (F.col("valid_to").isNull() | (F.col("second_order") < F.col("valid_to")))
    )
    return pairs.join(ranged, cond, "inner").select(
        "user_id", "rule_id", F.col("first_order").alias("first_action_id"),
        F.col("second_order").alias("second_action_id"), "action1", "action2",
    )


def action_pattern_stream(
    spark: SparkSession, actions_source: str, rules_source: str, log_path: str, alerts_path: str,
    checkpoint: str, files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Match adjacent actions against the rules in force, both read as streams.

    Rules may arrive before, between or after the actions they apply to, and
    their folder may appear after the job has started. Pairs of actions and
    rules are kept in ``log_path``. When a rule arrives, the pairs from its
    start on are matched again, and what changed is written: new alerts, and
    those that no longer hold with a null ``rule_id``. ``alerts_of`` reads the
    alerts that hold.
    """
    require_own_sink(spark, checkpoint, log_path, alerts_path)
    actions = read_parquet_stream(spark, actions_source, SCHEMAS["user_actions"], files_per_trigger).select("user_id", "action_id", "action")
    # Unlike a folder, a pattern need not match anything yet.
    rules = read_parquet_stream(spark, f"{rules_source}/*.parquet", SCHEMAS["action_rules"])
    both = actions.unionByName(rules, allowMissingColumns=True)
    log, write_alerts = batch_writer(log_path), batch_writer(alerts_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session, new = batch.sparkSession, F.col("batch_id") == batch_id
        acts = with_rest(
            batch.where("action_id is not null").select(*actions.columns), earlier_rest(session, checkpoint, batch_id)
        )
        found = adjacent_pairs(acts)
        log(found.unionByName(batch.where("valid_from is not null").select(*rules.columns), allowMissingColumns=True), batch_id)
        keep_rest(last_rows(acts, "user_id", "action_id"), checkpoint, batch_id)
        logged = session.read.parquet(log_path).where(F.col("batch_id") <= batch_id)
        known = logged.where("valid_from is not null").select(*rules.columns, "batch_id")
        pairs = logged.where("second_order is not null").select(*found.columns, "batch_id")
        since = known.where(new).agg(F.min("valid_from")).first()[0]
        if since is None or batch_id == 0:
            write_alerts(match_rules(pairs.where(new), known.drop("batch_id")), batch_id)
            return
        found = match_rules(pairs.where(new | (F.col("second_order") >= since)), known.drop("batch_id"))
        before = alerts_of(session.read.parquet(alerts_path).where(F.col("batch_id") < batch_id))
        pair = ["first_action_id", "second_action_id"]
        gone = before.where(F.col("second_action_id") >= since).join(found, pair, "left_anti")
        write_alerts(
            found.join(before, [*pair, "rule_id"], "left_anti").select(*found.columns)
            .unionByName(gone.withColumn("rule_id", F.lit(None).cast("long"))),
            batch_id,
        )

    w = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def alerts_of(written: DataFrame) -> DataFrame:
    """The alerts that hold, from what ``action_pattern_stream`` wrote (with its ``batch_id``)."""
    names = ["user_id", "rule_id", "first_action_id", "second_action_id", "action1", "action2"]
    latest = written.groupBy("first_action_id", "second_action_id").agg(F.max_by(F.struct(*names), "batch_id").alias("a"))
    return latest.select("a.*").where("rule_id is not null")


def gate_join_stream(
    spark: SparkSession, csv_root: str, out_path: str, checkpoint: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream-to-stream join of entries and exits by plate over all history.

    No watermark: both sides stay in state and every pair is emitted once,
    whichever side arrives first.
    """
    passages = read_day_stream(spark, csv_root, GATE_SCHEMA, files_per_trigger)
    return start_file_sink(in_out_pairs(passages), out_path, checkpoint)


def window_sums_drop_late_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    size: str = "5 seconds", files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Tumbling sums per sensor; a row whose window had closed is dropped.

    ``source`` holds readings already stamped and filtered by
    ``stamped_readings_stage(valid_only=True, drop_closed_window=size)``,
    which applies the per-row rule exactly. Spark's own watermark here lags
    the per-row one, so it drops nothing more; it only decides when a window
    is complete, and each window is written once, when it closes.
    """
    rows = read_parquet_stream(spark, source, STAMPED_SCHEMA, files_per_trigger)
    agg = (
        rows.withColumn("event_time", ms_to_timestamp("ts_ms"))
        .withWatermark("event_time", "0 seconds")
        .groupBy("sensor_id", F.window("event_time", size))
        .agg(
            F.sum("temperature").alias("temperature_sum"), F.count(F.lit(1)).alias("readings"),
            F.max_by("ts_ms", "seq").alias("last_ts_ms"),
        )
        .select("sensor_id", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "temperature_sum", "readings", "last_ts_ms")
    )
    return start_file_sink(agg, out_path, checkpoint)


def session_sums_drop_late_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    gap: str = "10 seconds", files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Session sums per sensor; a row whose session had closed is dropped.

    ``source`` holds readings stamped by ``stamped_readings_stage(valid_only=True)``.
    Each session is written once, when it closes.
    """
    rows = _with_event_watermark(read_parquet_stream(spark, source, STAMPED_SCHEMA, files_per_trigger), "ts_ms")
    closed = P.packed(rows, "sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        P.SessionSumProcessor("sensor_id", "seq", "ts_ms", "temperature", "watermark_ms", to_ms(gap)),
        "sensor_id string, low_ms long, end_ms long, total double, readings long, last_ts_ms long", "Append", "EventTime",
    )
    return start_batches_once(
        closed.select(
            "sensor_id", ms_to_timestamp("low_ms").alias("window_start"), ms_to_timestamp("end_ms").alias("window_end"),
            F.col("total").alias("temperature_sum"), "readings", "last_ts_ms",
        ),
        out_path, checkpoint,
    )


def sensor_line_ingest_stream(
    spark: SparkSession, source: str, readings_path: str, quarantine_path: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Parse newly arriving sensor-line files; readings and quarantine are
    written per batch id, so no line appears twice after a restart."""
    require_own_sink(spark, checkpoint, readings_path, quarantine_path)
    lines = read_parquet_stream(spark, source, SCHEMAS["sensor_lines"], files_per_trigger)
    parsed = parse_readings(lines)
    good, bad = batch_writer(readings_path), batch_writer(quarantine_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good(batch.where(F.col("reason").isNull())
                 .select("line_id", "sensor_id", "ts_ms", "temperature"), batch_id)
            bad(batch.where(F.col("reason").isNotNull()).select("line_id", "value", "reason"), batch_id)
        finally:
            batch.unpersist()

    w = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def gate_passage_stream_load(
    spark: SparkSession, csv_root: str, warehouse_path: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append gate passages to the warehouse as new day folders land, once per batch id."""
    passages = read_day_stream(spark, csv_root, GATE_SCHEMA, files_per_trigger)
    return start_batches_once(passages, warehouse_path, checkpoint, available_now)


def equipment_upsert_stream(
    spark: SparkSession, source: str, url: str, table: str, properties: dict, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of equipment rows into a keyed JDBC table.

    Within a batch the greatest row_id per id wins; the sink keeps
    ``row_id`` and a merge only replaces an older version, so replaying a
    batch after a restart changes nothing.
    """
    rows = read_parquet_stream(spark, source, SCHEMAS["equipment_rows"], files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(batch.select(*SINK_COLUMNS, "row_id"), url, table, ["id"], properties,
                    order="row_id", keep_order=True)

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def fraud_alert_stream(
    spark: SparkSession, source: str, alerts_path: str, checkpoint: str,
    small: float = 1.0, large: float = 500.0, within: str = "1 minute",
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Fraud alerts over a transaction stream keyed by account.

    An account's transactions must arrive in txn_id order across micro-batches.
    Re-sent copies then repeat a txn_id that their account has passed, so its
    greatest one is all the state they need. A new transaction that arrives
    after a batch with a higher txn_id is dropped like a copy. Alerts land in a batch-keyed table, once per txn_id across restarts.
    """
    rows = read_parquet_stream(spark, source, SCHEMAS["transactions"], files_per_trigger)

    def step(batch: DataFrame, last: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        new = batch.select("account_id", "txn_id", "ts_ms", "amount").dropDuplicates(["account_id", "txn_id"])
        if last is not None:
            passed = last.select("account_id", F.col("txn_id").alias("passed"))
            new = new.join(passed, "account_id", "left").where("passed is null or txn_id > passed").drop("passed")
        known = with_rest(new, last)
        alerts = fraud_alerts(known, "account_id", "txn_id", "ts_ms", "amount", small, large, within)
        found = alerts.where("is_new").select("account_id", "txn_id", "small_order", "amount", "ts_ms")
        return found, last_rows(known, "account_id", "txn_id")

    return start_tables_once(rows, alerts_path, checkpoint, step, available_now)


def late_window_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    size: str = "10 seconds", slide: str = "5 seconds", lateness: str = "2 seconds",
    delay: str = "3 seconds", files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Sliding windows with allowed lateness over readings stamped with their
    watermark (``stamped_readings_stage(valid_only=True, delay=delay)``).

    ``delay`` is that of the stamps. A window fires once the watermark has
    reached ``end - 1``.

    The sink holds firings (``kind = 'firing'``) and the side output of rows
    too late for every window (``kind = 'late_row'``); see ``firings_of`` and
    ``late_rows_of``. A reading is kept until the lateness
    of its last window has passed.
    """
    rows = read_parquet_stream(spark, source, STAMPED_SCHEMA, files_per_trigger)
    size_ms, slide_ms, late_ms = to_ms(size), to_ms(slide), to_ms(lateness)
    windows = (size_ms, slide_ms, late_ms)

    def watermark(known: DataFrame) -> Column:
        highest = known.agg(F.max("ts_ms")).first()[0]
        return F.lit(None if highest is None else highest - to_ms(delay) - 1).cast("long")

    def step(batch: DataFrame, still_open: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        known = with_rest(batch, still_open).drop("is_new")
        now, first = watermark(known), F.lit(batch.agg(F.min("seq")).first()[0])
        fired = window_with_lateness(known, ["sensor_id"], "seq", "ts_ms", "watermark_ms", "temperature", *windows)
        # A window fires on time in the batch that moves the watermark past its end.
        end = F.col("window_end_ms") - 1
        on_time = F.col("trigger").isNull() & (end <= now)
        if still_open is not None:
            on_time &= end > watermark(still_open)
        late = late_rows(batch, "ts_ms", "watermark_ms", *windows).select(
            F.lit("late_row").alias("kind"), "sensor_id", F.col("seq").alias("trigger"), F.col("temperature").alias("value_sum"),
            F.col("ts_ms").alias("last_time"), F.col("seq").alias("row_order"), F.col("ts_ms").alias("row_time"),
            F.col("watermark_ms").alias("row_watermark"),
        )
        results = fired.where(on_time | (F.col("trigger") >= first)).drop("window_end_ms").withColumn("kind", F.lit("firing"))
        last_end = floor_to("ts_ms", slide_ms) + F.lit(size_ms)
        return results.unionByName(late, allowMissingColumns=True), known.where(last_end - 1 + late_ms > now)

    return start_tables_once(rows, out_path, checkpoint, step)


def firings_of(late_windows: DataFrame, size: str = "10 seconds") -> DataFrame:
    """The firings in a ``late_window_stream`` sink, as the table job reports them."""
    f = late_windows.where(F.col("kind") == "firing")
    return f.select(
        "sensor_id", ms_to_timestamp("window_start_ms").alias("window_start"),
        ms_to_timestamp(F.col("window_start_ms") + F.lit(to_ms(size))).alias("window_end"),
        F.col("trigger").alias("trigger_seq"), F.col("value_sum").alias("temperature_sum"),
        F.col("rows").alias("readings"), F.col("last_time").alias("last_ts_ms"),
    )


def late_rows_of(late_windows: DataFrame) -> DataFrame:
    """The side output in a ``late_window_stream`` sink."""
    return late_windows.where(F.col("kind") == "late_row").select(
        F.col("row_order").alias("seq"), "sensor_id", F.col("row_time").alias("ts_ms"),
        F.col("value_sum").alias("temperature"), F.col("row_watermark").alias("watermark_ms"),
    )


# Reference SQL of the watermark-exact window job over a whole replay: rows
# whose 5 s window had closed by the watermark they saw are dropped.
STREAM_WINDOW_SUMS_DROP_LATE_SQL = """
WITH r AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 1 AS wm
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
k AS (SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws FROM r)
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS readings, arg_max(ts_ms, seq) AS last_ts_ms
FROM k WHERE wm IS NULL OR ws + 5000 - 1 > wm
GROUP BY sensor_id, ws
"""
