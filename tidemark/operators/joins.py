"""Joins: all-history equi-joins of two inputs and adjacent-pair rule matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_ROWS_PER_BLOCK, Prefix, keyed_prefix

# Rule tables up to this many rows are broadcast to every task; above it
# the rule in force is found by a distributed as-of scan instead.
MAX_BROADCAST_RULES = 100_000


def join_streams(left: DataFrame, right: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Inner many-to-many equi-join over all history: every pair once.

    Time plays no part. A hot key's pairs are the result itself; adaptive
    skew handling splits oversized join partitions.
    """
    return left.join(right, [key] if isinstance(key, str) else list(key), "inner")


def rules_in_force(rules: DataFrame, valid_from: str = "valid_from", rule_id: str = "rule_id") -> DataFrame:
    """Each rule with ``valid_to``: the next rule's ``valid_from`` (null for the last).

    A later rule replaces the earlier one, even with the same pair.
    """
    w = Window.orderBy(valid_from, rule_id)
    return rules.withColumn("valid_to", F.lead(valid_from).over(w))


def match_pattern(
    actions: DataFrame,
    rules: DataFrame,
    key: str = "user_id",
    order: str = "action_id",
    action: str = "action",
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
) -> DataFrame:
    """(key, rule) whenever two adjacent actions of a key equal the pair of the
    rule in force at the second action.

    ``rules`` has ``rule_id, action1, action2, valid_from``; the rule in force
    at an action is the one with the greatest ``valid_from <= order``. Before
    the first rule nothing matches, but the previous action is still
    recorded. Comparison is exact; a null action never matches. Output:
    key, rule_id, first_order, second_order, action1, action2.
    """
    pairs = keyed_prefix(
        actions.select(key, order, action), [key], order,
        {"__p": Prefix("prev", F.struct(F.col(order).alias("o"), F.col(action).alias("a")))},
        rows_per_block,
    ).where(F.col("__p").isNotNull() & F.col("__p.a").isNotNull() & F.col(action).isNotNull())
    pairs = pairs.select(
        key, F.col("__p.o").alias("first_order"), F.col(order).alias("second_order"),
        F.col("__p.a").alias("__a1"), F.col(action).alias("__a2"),
    )
    n_rules = rules.limit(max_broadcast_rules + 1).count()
    if n_rules <= max_broadcast_rules:
        ranged = F.broadcast(rules_in_force(rules))
        cond = (
            (F.col("__a1") == F.col("action1")) & (F.col("__a2") == F.col("action2"))
            & (F.col("valid_from") <= F.col("second_order"))
            & (F.col("valid_to").isNull() | (F.col("second_order") < F.col("valid_to")))
        )
        matched = pairs.join(ranged, cond, "inner")
    else:
        matched = _as_of_rules(pairs, rules, rows_per_block).where(
            (F.col("__a1") == F.col("action1")) & (F.col("__a2") == F.col("action2"))
        )
    return matched.select(key, "rule_id", "first_order", "second_order", "action1", "action2")


def _as_of_rules(pairs: DataFrame, rules: DataFrame, rows_per_block: int) -> DataFrame:
    """Attach to each pair the rule in force at ``second_order`` by one running
    maximum over the union of rules and pairs on a shared order axis."""
    rule = F.struct("valid_from", "rule_id", "action1", "action2")
    r = rules.select(
        (F.col("valid_from") * 2).alias("__ord"), rule.alias("__rule"),
        *[F.lit(None).cast(t).alias(c) for c, t in pairs.dtypes],
    )
    p = pairs.select(
        (F.col("second_order") * 2 + 1).alias("__ord"),
        F.lit(None).cast(rules.select(rule.alias("x")).schema["x"].dataType).alias("__rule"),
        *pairs.columns,
    )
    scanned = keyed_prefix(
        r.unionByName(p), [], "__ord", {"__in_force": Prefix("max", F.col("__rule"))}, rows_per_block
    )
    return scanned.where(F.col("__ord") % 2 == 1).select(
        *pairs.columns, "__in_force.rule_id", "__in_force.action1", "__in_force.action2"
    )
