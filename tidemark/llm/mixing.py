"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key with its quality weight as rate
(Efraimidis and Spirakis). In the order of their keys, the documents of a
source are a weighted random sample for every length of prefix, so a budget of
words is met by a prefix sum. A target above the source's own size first takes
complete passes over the source; only the rest is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.session import work_path

#: What the sources weigh in turn, in the order of their names.
WEIGHTS = (5, 2, 1)
#: A source is used at most so many times over.
MAX_REPEATS = 3
#: Up to so many sources, their targets go to all tasks instead of being joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """2 for texts of 50 words or more whose mean word length is like that of prose, else 1."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when((size >= 50) & mean.between(4, 11), 2.0).otherwise(1.0)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` and ``source_size``.

    The targets share the size of all sources by weight. None is above
    ``repeats`` times its source; what that cuts off goes to the others by
    weight. Sources fill up in the order of size over weight, so one pass of
    prefix sums finds which are full.
    """
    w = W.orderBy(F.col("source").asc_nulls_last())
    rank = F.pmod(F.row_number().over(w) - 1, F.lit(len(weights)))
    share = F.element_at(F.array(*map(F.lit, weights)), rank.cast("int") + 1).cast("double")
    full = W.orderBy(F.col("most") / F.col("share"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(W.unboundedPreceding, -1), full.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sizes.withColumn("share", share).withColumn("most", F.col("source_size") * repeats)
        .withColumn("level", left / F.sum("share").over(after))
        .withColumn("open", (F.col("most") > F.col("level") * F.col("share")).cast("int"))
        # The first source that stays open has the highest level; it holds for all after it.
        .withColumn("level", F.max(F.when(F.col("open") == 1, F.col("level"))).over(W.partitionBy()))
        .withColumn("target", F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("share"), "most")))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[int, ...] = WEIGHTS,
    repeats: int = MAX_REPEATS,
    keep: tuple[str, ...] = (),
    seed: int = 11,
) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included; the document at the edge of a budget gives only the words that
    are left. Keys come from a hash of id and size, so reruns agree and
    repeated rows are told apart only by order. Null texts and ids are
    allowed: a null text has no words, and null ids count as one id. ``keep``
    names further columns to carry; others are ignored.

    No window holds a whole source: a source of n documents is cut into about
    sqrt(n) ranges of keys, the sums of these ranges are chained, and each
    range is finished on its own.
    """
    spark = docs.sparkSession
    carried = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)]
    staged = work_path(spark, "mixing")
    size, weight = F.col("size"), quality_weight(F.col("text"), F.col("size"))
    uniform = (F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    (
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"), *carried)
        # Never null, and in the order of the names with null last
        .withColumn("source", F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")))
        .withColumn("size", word_count(F.col("text")))
        # exp(-key): falls as the key rises and lies between 0 and 1
        .withColumn("order", F.pow(uniform, 1 / weight))
        .drop("text").write.parquet(staged)
    )
    rows = spark.read.parquet(staged)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, repeats).select("source", "target")
    plan = (
        sources.join(targets, "source").withColumn("ranges", F.ceil(F.sqrt("n")))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.floor(F.col("target")) - F.col("passes") * F.col("source_size"))
    )
    if sources.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    cut = rows.join(plan, "source").withColumn("range", F.floor((1 - F.col("order")) * F.col("ranges")))
    sums = cut.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before_range"))
    within = W.partitionBy("source", "range").orderBy(F.col("order").desc(), "id", "size")
    placed = cut.withColumn(
        "in_range", F.sum("size").over(within.rowsBetween(W.unboundedPreceding, 0)) - size
    ).join(sums, ["source", "range"])
    left = F.col("rest") - F.col("before_range") - F.col("in_range")
    return placed.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("passes") * size + F.greatest(F.lit(0), F.least(size, left))).cast("long").alias("taken"),
        *(F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)),
    )
