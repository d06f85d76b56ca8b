"""Fraud rules over card ``transactions``.

Re-sent rows repeat a ``txn_id`` with identical values, so each id counts
once; within an account, arrival order is ``txn_id`` and ``ts_ms`` stands
for the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.alerts import fraud_alerts
from tidemark.sources.tables import load_table


def unique_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ``txn_id`` (copies are identical, so any one will do)."""
    return load_table(spark, base_dir, "transactions").dropDuplicates(["txn_id"])


def _alerts(spark, base_dir, stale, small, large, within) -> DataFrame:
    out = fraud_alerts(
        unique_transactions(spark, base_dir), "account_id", "txn_id", "ts_ms", "amount",
        small, large, within, stale_timers=stale,
    )
    return out.select("account_id", "txn_id", out["small_order"].alias("small_txn_id"), "amount", "ts_ms")


def fraud_alert_job(
    spark: SparkSession, base_dir: str, small: float = 1.0, large: float = 500.0, within: str = "1 minute"
) -> DataFrame:
    """A transaction under ``small`` directly followed by one over ``large`` within ``within``."""
    return _alerts(spark, base_dir, False, small, large, within)


def fraud_alert_stale_timers(
    spark: SparkSession, base_dir: str, small: float = 1.0, large: float = 500.0, within: str = "1 minute"
) -> DataFrame:
    """The same rule where earlier small transactions' clean-up timers still clear the flag."""
    return _alerts(spark, base_dir, True, small, large, within)


_FRAUD_BASE = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
p AS (SELECT *, lag(txn_id) OVER w AS p_id, lag(amount) OVER w AS p_amount, lag(ts_ms) OVER w AS p_ts
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY txn_id)),
c AS (SELECT * FROM p WHERE p_id IS NOT NULL AND p_amount < 1.0 AND amount > 500.0
                         AND ts_ms - p_ts < 60000)
"""

FRAUD_ALERT_JOB_SQL = _FRAUD_BASE + """
SELECT account_id, txn_id, p_id AS small_txn_id, amount, ts_ms FROM c
"""

FRAUD_ALERT_STALE_TIMERS_SQL = _FRAUD_BASE + """
SELECT account_id, txn_id, p_id AS small_txn_id, amount, ts_ms FROM c
WHERE NOT EXISTS (SELECT 1 FROM t s WHERE s.account_id = c.account_id AND s.amount < 1.0
                  AND s.txn_id <= c.p_id AND c.p_ts < s.ts_ms + 60000 AND s.ts_ms + 60000 <= c.ts_ms)
"""
