"""Jobs over raw inputs: sensor lines, message lines and Base64 payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import is_number
from tidemark.operators import windows as W
from tidemark.operators.transforms import co_map, filter_keyword, tokenize, union_all, word_tokens
from tidemark.session import work_path
from tidemark.sources.lines import parse_fields, parse_readings, parsed_only
from tidemark.sources.outcomes import ACCEPTED, QUARANTINED, read_outcome, write_outcomes
from tidemark.sources.payloads import decode_payloads
from tidemark.sources.tables import load_table


def parsed_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor lines that parse, as (line_id, sensor_id, ts_ms, temperature)."""
    return parsed_only(parse_readings(load_table(spark, base_dir, "sensor_lines")))


def ingest_sensor_lines(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every sensor line and write readings and quarantine in one pass.

    Returns (readings, quarantine) read back from ``out_path``; together they
    hold every input line exactly once.
    """
    parsed = parse_readings(load_table(spark, base_dir, "sensor_lines"))
    write_outcomes(parsed, out_path)
    good = read_outcome(spark, out_path, ACCEPTED).select("line_id", "sensor_id", "ts_ms", "temperature")
    bad = read_outcome(spark, out_path, QUARANTINED).select("line_id", "value", "reason")
    return good, bad


def sensor_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed readings from the raw sensor lines (malformed lines are quarantined)."""
    good, _ = ingest_sensor_lines(spark, base_dir, work_path(spark, "sensor-line-ingest"))
    return good


SENSOR_LINE_INGEST_SQL = r"""
WITH f AS (SELECT line_id, string_split(value, ',') AS p FROM sensor_lines WHERE value IS NOT NULL),
t AS (SELECT line_id, len(p) AS n, trim(p[1], ' ' || chr(9)) AS sid, trim(p[2], ' ' || chr(9)) AS ts,
             trim(p[3], ' ' || chr(9)) AS te FROM f)
SELECT line_id, sid AS sensor_id, TRY_CAST(ts AS BIGINT) AS ts_ms, CAST(te AS DOUBLE) AS temperature
FROM t
WHERE n >= 3 AND sid <> '' AND regexp_full_match(ts, '-?[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL
  AND (regexp_full_match(te, '[+-]?[0-9]+(\.[0-9]+)?') OR te = 'NaN')
"""


def read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message line as it is, nulls and repeats included."""
    return load_table(spark, base_dir, "message_lines").select("line_id", "value")


READ_TEXT_LINES_SQL = "SELECT line_id, value FROM message_lines"


def keyword_lines(spark: SparkSession, base_dir: str, keyword: str = "ALERT") -> DataFrame:
    """Message lines that contain ``keyword`` (exact characters)."""
    return filter_keyword(read_text_lines(spark, base_dir), "value", keyword)


KEYWORD_LINES_SQL = "SELECT line_id, value FROM message_lines WHERE contains(value, 'ALERT')"


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per lower-case word token of each message line."""
    return tokenize(read_text_lines(spark, base_dir), "value").select("line_id", "pos", "token")


TOKENIZE_LINES_SQL = r"""
WITH p AS (SELECT line_id, list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'),
                                      lambda x: x <> '') AS toks
           FROM message_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM p
"""


def count_words(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Occurrences of each word of ``value`` per window of ``received_at``."""
    words = lines.select("received_at", F.explode(word_tokens("value")).alias("word"))
    out = W.arrival_window(words, "word", "received_at", {"count": F.count(F.lit(1))}, size)
    return out.select("window_start", "window_end", "word", "count")


def windowed_word_count(spark: SparkSession, base_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word counts per five-second window of the arrival clock."""
    return count_words(load_table(spark, base_dir, "message_lines"), size)


WINDOWED_WORD_COUNT_SQL = r"""
WITH w AS (SELECT epoch_us(received_at) AS us,
                  unnest(regexp_split_to_array(lower(value), '[^a-z0-9_]+')) AS word
           FROM message_lines)
SELECT make_timestamp(us - ((us % 5000000) + 5000000) % 5000000) AS window_start,
       make_timestamp(us - ((us % 5000000) + 5000000) % 5000000 + 5000000) AS window_end,
       word, count(*) AS count
FROM w WHERE word <> ''
GROUP BY us - ((us % 5000000) + 5000000) % 5000000, word
"""


def decode_payload_table(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Decode every payload body and write texts and quarantine in one pass."""
    decoded = decode_payloads(load_table(spark, base_dir, "payloads"))
    write_outcomes(decoded.select("payload_id", "device_id", "body", "text", "reason"), out_path)
    good = read_outcome(spark, out_path, ACCEPTED).select("payload_id", "device_id", "text")
    bad = read_outcome(spark, out_path, QUARANTINED).select("payload_id", "body", "reason")
    return good, bad


def payload_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded payload texts (null and invalid bodies are quarantined)."""
    good, _ = decode_payload_table(spark, base_dir, work_path(spark, "payload-decode"))
    return good


def merged_reading_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings and readings parsed from raw lines in one feed, duplicates kept."""
    typed = load_table(spark, base_dir, "readings").select(
        F.lit("readings").alias("origin"), F.col("seq").alias("source_id"),
        "sensor_id", "ts_ms", "temperature",
    )
    lines = parsed_sensor_lines(spark, base_dir).select(
        F.lit("lines").alias("origin"), F.col("line_id").alias("source_id"),
        "sensor_id", "ts_ms", "temperature",
    )
    return union_all(typed, lines)


MERGED_READING_FEED_SQL = (
    "SELECT 'readings' AS origin, seq AS source_id, sensor_id, ts_ms, temperature FROM readings "
    "UNION ALL SELECT 'lines' AS origin, line_id AS source_id, sensor_id, ts_ms, temperature FROM ("
    + SENSOR_LINE_INGEST_SQL + ")"
)


def co_map_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings become warnings and parsed raw lines become health notices."""
    return co_map(
        load_table(spark, base_dir, "readings"),
        parsed_sensor_lines(spark, base_dir),
        [F.lit("readings").alias("origin"), F.col("seq").alias("source_id"), "sensor_id",
         "temperature", F.lit("warning").alias("status")],
        [F.lit("lines").alias("origin"), F.col("line_id").alias("source_id"), "sensor_id",
         F.lit(None).cast("double").alias("temperature"), F.lit("healthy").alias("status")],
    )


CO_MAP_HEALTH_SQL = (
    "SELECT 'readings' AS origin, seq AS source_id, sensor_id, temperature, 'warning' AS status "
    "FROM readings UNION ALL SELECT 'lines', line_id, sensor_id, CAST(NULL AS DOUBLE), 'healthy' FROM ("
    + SENSOR_LINE_INGEST_SQL + ")"
)


def unify_readings(spark: SparkSession, base_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Bring typed readings, raw lines and device messages into one table without copies.

    Returns the merged readings (sensor_id, ts_ms, temperature) and the
    unusable lines and messages (feed, id, reason), read back from two new
    folders under ``out_path``. Readings without a temperature are in neither.
    """
    entry = ["sensor_id", "ts_ms", "temperature"]
    lines = parse_readings(load_table(spark, base_dir, "sensor_lines")).select(
        F.lit("sensor_lines").alias("feed"), F.col("line_id").alias("id"), *entry, "reason"
    )
    messages = decode_payloads(load_table(spark, base_dir, "payloads")).withColumn("line", parse_fields("text")).select(
        F.lit("payloads").alias("feed"), F.col("payload_id").alias("id"), *(f"line.{c}" for c in entry),
        F.coalesce("reason", "line.reason").alias("reason"),
    )
    raw = union_all(lines, messages)
    merged, unusable = f"{out_path}/readings", f"{out_path}/quarantine"
    raw.where("reason is not null").select("feed", "id", "reason").write.parquet(unusable)
    usable = union_all(load_table(spark, base_dir, "readings").select(*entry), raw.where("reason is null").select(*entry))
    usable.where(is_number("temperature")).distinct().write.parquet(merged)
    return spark.read.parquet(merged), spark.read.parquet(unusable)


def unified_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of readings and lowest, highest and mean temperature per sensor and UTC day over all feeds."""
    merged, _ = unify_readings(spark, base_dir, work_path(spark, "unified-readings"))
    # Rounded down without leaving 64 bits, whatever time a raw line claims.
    day = F.expr("ts_ms div 86400000 - if(ts_ms % 86400000 < 0, 1, 0)")
    return merged.groupBy("sensor_id", day.alias("epoch_day")).agg(
        F.count("*").alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("mean_temperature"),
    )
