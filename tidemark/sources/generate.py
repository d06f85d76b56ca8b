"""A repeatable, distributed generator of synthetic sensor readings.

Each sensor starts at ``65 + 20 Z`` and moves by ``0.5 Z`` every tick (100
ms), with Z a standard normal draw. Draws come from a hash of (seed,
sensor, tick, stream), not from a random generator's state, so the same
parameters give the same rows on any cluster layout and partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_ROWS_PER_BLOCK, Prefix, keyed_prefix

#: Ticks of a sensor that are made in one place.
RUN = 10_000

_MASK53 = (1 << 53) - 1


def hashed_uniform(*parts: Column) -> Column:
    """A uniform draw in (0, 1) from the 64-bit hash of ``parts``."""
    bits = F.xxhash64(*parts).bitwiseAND(F.lit(_MASK53)).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def hashed_normal(*parts: Column) -> Column:
    """A standard normal draw (Box-Muller over two hashed uniforms)."""
    u1 = hashed_uniform(*parts, F.lit(1))
    u2 = hashed_uniform(*parts, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_readings(
    sensors: DataFrame,
    ticks: int = 1000,
    seed: int = 0,
    start_ms: int = 1_769_904_000_000,
    tick_ms: int = 100,
    start_mean: float = 65.0,
    start_sd: float = 20.0,
    step_sd: float = 0.5,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """One row per sensor in ``sensors`` (column ``sensor_id``) and tick.

    Each sensor's ticks are dealt out in runs of ``RUN``, so the work is spread
    evenly; the random walk is a running sum per sensor in tick order.
    Output: sensor_id, tick, ts_ms, temperature.
    """
    ids = sensors.select("sensor_id").where(F.col("sensor_id").isNotNull()).distinct()
    runs = ids.select("sensor_id", F.explode(F.sequence(F.lit(0), F.lit((ticks - 1) // RUN))).alias("run"))
    first = F.col("run").cast("long") * F.lit(RUN)
    rows = runs.repartition("sensor_id", "run").select(
        "sensor_id", F.explode(F.sequence(first, F.least(first + F.lit(RUN - 1), F.lit(ticks - 1).cast("long")))).alias("tick")
    )
    z = hashed_normal(F.lit(seed), F.col("sensor_id"), F.col("tick"))
    step = F.when(F.col("tick") == 0, F.lit(start_mean) + F.lit(start_sd) * z).otherwise(F.lit(step_sd) * z)
    walked = keyed_prefix(
        rows.withColumn("__step", step), ["sensor_id"], "tick",
        {"temperature": Prefix("sum", F.col("__step"))}, rows_per_block,
    )
    return walked.select(
        "sensor_id", "tick", (F.lit(start_ms) + F.col("tick") * tick_ms).alias("ts_ms"), "temperature"
    )
