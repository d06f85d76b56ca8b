"""Parse raw ``sensor_id,epoch_ms,temperature`` lines into typed readings.

The grammar is strict and checked with JVM regular expressions, so a bad
line never fails the job: it is set aside with a reason instead.

- the value is split at every ``,``; at least three fields, extras ignored;
- each field is trimmed of ASCII spaces and tabs;
- field 1 (sensor id) must be non-empty and is kept byte for byte;
- field 2 (epoch ms) is an optional ``-`` and ASCII digits within 64 bits;
- field 3 (temperature) is an optional sign and ASCII digits with an
  optional ``.`` fraction, or exactly ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS_PATTERN = r"^-?[0-9]+\z"
TEMPERATURE_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?|NaN)\z"


def _trim_blank(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def parse_fields(value: str | Column) -> Column:
    """A struct (sensor_id, ts_ms, temperature, reason); reason is null when the line parses."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",", -1)
    sid = _trim_blank(F.get(parts, 0))
    ts_txt = _trim_blank(F.get(parts, 1))
    t_txt = _trim_blank(F.get(parts, 2))
    ts = F.when(ts_txt.rlike(TS_PATTERN), ts_txt.try_cast("bigint"))
    temp = F.when(t_txt.rlike(TEMPERATURE_PATTERN), t_txt.cast("double"))
    reason = (
        F.when(v.isNull(), F.lit("null line"))
        .when(F.size(parts) < 3, F.lit("fewer than three fields"))
        .when(sid == "", F.lit("empty sensor id"))
        .when(ts.isNull(), F.lit("bad timestamp"))
        .when(temp.isNull(), F.lit("bad temperature"))
    )
    return F.struct(
        sid.alias("sensor_id"), ts.alias("ts_ms"), temp.alias("temperature"), reason.alias("reason")
    )


def parse_readings(df: DataFrame, value: str = "value", id_col: str = "line_id") -> DataFrame:
    """Every line with its parse: id, raw value, typed fields and a reason (null if parsed)."""
    return df.select(F.col(id_col), F.col(value), parse_fields(value).alias("__p")).select(
        id_col, value, "__p.sensor_id", "__p.ts_ms", "__p.temperature", "__p.reason"
    )


def parsed_only(parsed: DataFrame, id_col: str = "line_id") -> DataFrame:
    """The lines that parse, as readings."""
    return parsed.where(F.col("reason").isNull()).select(id_col, "sensor_id", "ts_ms", "temperature")


def quarantined(parsed: DataFrame, id_col: str = "line_id", value: str = "value") -> DataFrame:
    """The lines that do not parse, with their raw value and a reason."""
    return parsed.where(F.col("reason").isNotNull()).select(id_col, value, "reason")
