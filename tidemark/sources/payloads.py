"""Decode Base64 payload bodies to text, setting bad bodies aside.

A body is valid when it uses the standard alphabet, its length is a
multiple of four and ``=`` appears only as the last one or two characters.
Decoded bytes are read as UTF-8; every maximal ill-formed byte sequence
becomes one U+FFFD, so a valid body is never rejected for its bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE64_PATTERN = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_base64_text(body: str | Column) -> Column:
    """A struct (text, reason): the decoded text, or null with the reason it failed."""
    b = F.col(body) if isinstance(body, str) else body
    valid = b.rlike(BASE64_PATTERN)
    text = F.make_valid_utf8(F.unbase64(b).cast("string"))
    return F.struct(
        F.when(valid, text).alias("text"),
        F.when(b.isNull(), F.lit("null body"))
        .when(~valid, F.lit("not valid base64"))
        .alias("reason"),
    )


def decode_payloads(df: DataFrame, body: str = "body") -> DataFrame:
    """Every row with ``text`` and ``reason`` (null when the body decoded)."""
    return df.withColumn("__d", decode_base64_text(body)).select(
        *[c for c in df.columns], "__d.text", "__d.reason"
    )
