"""Jobs that run user-supplied functions: maps, filters, flat-maps, a map with
set-up and tear-down, a mergeable aggregate and a keyed processor."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import is_number
from tidemark.operators import udfs as U
from tidemark.plans.transactions import unique_transactions
from tidemark.sources.payloads import decode_payloads
from tidemark.sources.tables import load_table


class ReadingLabel:
    """A one-to-one map given as a class: ``sensor_id:temperature``."""

    def map(self, sensor_id, temperature):
        return f"{sensor_id}:{temperature}"


def map_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading mapped by a user class to a text label."""
    out = U.map_udf(load_table(spark, base_dir, "readings"), ReadingLabel(), "string",
                    ["sensor_id", "temperature"], out="label")
    return out.select("seq", "label")


class ContainsKeyword:
    """A predicate configured with a parameter: the text holds ``keyword``."""

    def __init__(self, keyword: str):
        self.keyword = keyword

    def filter(self, values: pd.Series) -> pd.Series:
        return values.str.contains(self.keyword, regex=False)


def filter_udf(spark: SparkSession, base_dir: str, keyword: str = "ALERT") -> DataFrame:
    """Message lines kept by a user predicate configured with a keyword."""
    lines = load_table(spark, base_dir, "message_lines").select("line_id", "value")
    return U.filter_udf(lines, ContainsKeyword(keyword), ["value"], vectorized=True)


class FieldSplitter:
    """Zero or more rows per line: one per field between separators."""

    def __init__(self, sep: str = ","):
        self.sep = sep

    def flat_map(self, row: dict):
        value = row["value"]
        if value is None:
            return []
        return [(row["line_id"], i + 1, f) for i, f in enumerate(value.split(self.sep))]


def flat_map_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw sensor line flat-mapped by a user function into its fields."""
    lines = load_table(spark, base_dir, "sensor_lines")
    return U.flat_map_udf(lines, FieldSplitter(","), "line_id bigint, pos int, field string",
                          ["line_id", "value"])


class BatchMessage:
    """Splits a batch message of a device into its values.

    The text begins with ``µ-batch ``; what follows is split at semicolons. A
    piece that is no plain decimal number has a null value. Other texts and
    null give nothing.
    """

    START = "µ-batch "
    NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

    def flat_map(self, row: dict) -> Iterator[tuple[int, float | None]]:
        text = row["text"]
        if text is not None and text.startswith(self.START):
            for pos, piece in enumerate(text[len(self.START) :].split(";"), 1):
                yield pos, float(piece) if self.NUMBER.fullmatch(piece) else None


def sql_unpack_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of the devices' batch messages, unpacked in SQL by a user's table function."""
    U.register_table_function(spark, "unpack_message", BatchMessage(), "pos int, value double", ["text"])
    decode_payloads(load_table(spark, base_dir, "payloads"), "body").createOrReplaceTempView("decoded_payloads")
    return spark.sql("""
        SELECT payload_id, device_id, pos, value
        FROM decoded_payloads, LATERAL unpack_message(text)
        WHERE startswith(text, 'µ-batch ')
    """)


SQL_UNPACK_MESSAGES_SQL = r"""
WITH d AS (SELECT payload_id, device_id, try(decode(from_base64(body))) AS text FROM payloads
           WHERE regexp_full_match(body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')),
p AS (SELECT payload_id, device_id, string_split(substr(text, 9), ';') AS pieces FROM d WHERE starts_with(text, 'µ-batch ')),
v AS (SELECT payload_id, device_id, unnest(range(1, len(pieces) + 1))::INT AS pos, unnest(pieces) AS piece FROM p)
SELECT payload_id, device_id, pos, CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+(\.[0-9]+)?') THEN piece::DOUBLE END AS value
FROM v
"""


class TemperatureLabeler:
    """Appends `` temperature`` to each sensor id; counts its batches between
    set-up and tear-down, as a connection or model handle would be held."""

    def open(self) -> None:
        self.batches = 0

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.batches += 1
        return pd.DataFrame({"seq": batch["seq"], "label": batch["sensor_id"] + " temperature"})

    def close(self) -> None:
        self.batches = -1


def map_with_setup_demo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading labelled ``<sensor_id> temperature`` by a map with a task life cycle."""
    rows = load_table(spark, base_dir, "readings").select("seq", "sensor_id")
    return U.map_with_setup(rows, TemperatureLabeler, "seq bigint, label string")


MAP_WITH_SETUP_DEMO_SQL = "SELECT seq, sensor_id || ' temperature' AS label FROM readings"


class MeanAccumulator:
    """Sum and count, merged by adding, finished by dividing."""

    def create(self) -> tuple:
        return (0.0, 0)

    def add(self, acc: tuple, values: pd.Series) -> tuple:
        return (acc[0] + float(values.sum()), acc[1] + int(values.count()))

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc: tuple) -> tuple:
        return (acc[1], acc[0] / acc[1] if acc[1] else None)


def sensor_mean_accumulator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor mean temperature through a mergeable user accumulator."""
    rows = load_table(spark, base_dir, "readings").where(is_number("temperature"))
    return U.aggregate_udf(rows, "sensor_id", "temperature", MeanAccumulator(),
                           "total double, n bigint", "readings bigint, mean_temperature double")


SENSOR_MEAN_ACCUMULATOR_SQL = """
SELECT sensor_id, count(*) AS readings, avg(temperature) AS mean_temperature
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY sensor_id
"""


def smoothed(so_far: float, temperature: float) -> float:
    """Exponential smoothing: a new reading counts for a fifth."""
    return 0.8 * so_far + 0.2 * temperature


def running_fold(
    spark: SparkSession, base_dir: str, fold: Callable[[float, float], float] = smoothed
) -> DataFrame:
    """Each sensor's temperatures folded in arrival order by a user function, every step."""
    rows = load_table(spark, base_dir, "readings").where(is_number("temperature"))
    return U.fold_udf(rows, "sensor_id", "seq", "temperature", fold, "smoothed").select("seq", "sensor_id", "smoothed")


RUNNING_FOLD_SQL = """
SELECT seq, sensor_id,
       list_reduce(list(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING),
                   lambda a, t: 0.8 * a + 0.2 * t) AS smoothed
FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
"""


class RefundMatcher:
    """Finds the purchase that a refund belongs to.

    The first input has an account's purchases, the second its refunds. A
    refund takes the account's latest purchase of at least its amount. A
    purchase serves one refund at most, and none once ``within_ms`` have
    passed. State: the purchases that are still open.
    """

    def __init__(self, within_ms: int = 86_400_000) -> None:
        self.within_ms = within_ms

    def process(self, key, purchase, state, timers):
        due = purchase["ts_ms"] + self.within_ms
        state.setdefault(due, {})[purchase["txn_id"]] = purchase["amount"]
        timers.add(due)
        return []

    def process_other(self, key, refund, state, timers):
        enough = [(txn, due) for due, some in state.items() for txn, amount in some.items() if amount >= -refund["amount"]]
        txn, due = max(enough, default=(None, None))
        if txn is not None:
            del state[due][txn]
        return [(key, refund["txn_id"], -refund["amount"], txn)]

    def on_timer(self, key, when, state, timers):
        del state[when]
        return []


REFUND_SCHEMA = "account_id bigint, refund_txn_id bigint, refunded double, purchase_txn_id bigint"


def purchases_and_refunds(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions with a positive and with a negative amount."""
    amount = F.col("amount")
    return transactions.where(is_number("amount") & (amount > 0)), transactions.where(is_number("amount") & (amount < 0))


def keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every refund with the purchase that it belongs to, or null if the account has none to match.

    Purchases and refunds are two inputs of one user-written processor, which
    keeps an account's open purchases in state and lets timers expire them.
    """
    purchases, refunds = purchases_and_refunds(unique_transactions(spark, base_dir))
    return U.keyed_process(purchases, "account_id", "txn_id", "ts_ms", RefundMatcher, REFUND_SCHEMA, refunds)
