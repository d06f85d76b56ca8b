"""Pattern rules over the user click-stream (``user_actions`` and ``action_rules``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import match_pattern
from tidemark.operators.running import previous_row
from tidemark.sources.tables import load_table


def action_pattern_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A match whenever two adjacent actions of a user equal the pair of the rule in force."""
    out = match_pattern(
        load_table(spark, base_dir, "user_actions"), load_table(spark, base_dir, "action_rules"),
        "user_id", "action_id", "action",
    )
    return out.select(
        "user_id", "rule_id", F.col("first_order").alias("first_action_id"),
        F.col("second_order").alias("second_action_id"), "action1", "action2",
    )


ACTION_PATTERN_ALERTS_SQL = """
WITH a AS (SELECT *, lag(action_id) OVER w AS p_id, lag(action) OVER w AS p_action
           FROM user_actions WINDOW w AS (PARTITION BY user_id ORDER BY action_id)),
r AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from, rule_id) AS valid_to FROM action_rules)
SELECT a.user_id, r.rule_id, a.p_id AS first_action_id, a.action_id AS second_action_id,
       r.action1, r.action2
FROM a JOIN r ON r.valid_from <= a.action_id AND (r.valid_to IS NULL OR a.action_id < r.valid_to)
WHERE a.p_id IS NOT NULL AND a.p_action = r.action1 AND a.action = r.action2
"""


def rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each rule's pair of actions occurs in the whole history, and for how many users.

    Pairs are first counted per user, so a busy user or a common pair is one
    row before anything is shuffled by pair.
    """
    rules = load_table(spark, base_dir, "action_rules").select("rule_id", "action1", "action2")
    pair = ["action1", "action2"]
    followed = previous_row(load_table(spark, base_dir, "user_actions"), "user_id", "action_id", ["action"], "before")
    pairs = followed.select("user_id", F.col("before.action").alias("action1"), F.col("action").alias("action2"))
    counts = (
        pairs.join(rules.select(*pair).distinct(), pair, "left_semi")
        .groupBy("user_id", *pair).agg(F.count("*").alias("n"))
        .groupBy(*pair).agg(F.sum("n").alias("matches"), F.count("user_id").alias("users"))
    )
    return rules.join(counts, pair, "left").select(
        "rule_id", *pair, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("matches", "users"))
    )


RULE_BACKTEST_SQL = """
WITH p AS (SELECT user_id, lag(action) OVER (PARTITION BY user_id ORDER BY action_id) AS a1, action AS a2
           FROM user_actions)
SELECT rule_id, action1, action2, count(a1) AS matches, count(DISTINCT user_id) AS users
FROM (SELECT *, row_number() OVER () AS rule_row FROM action_rules) r
LEFT JOIN p ON a1 = action1 AND a2 = action2
GROUP BY rule_row, rule_id, action1, action2
"""
