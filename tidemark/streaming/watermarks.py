"""Per-row watermarks on a stream.

Spark advances a stream's watermark once per micro-batch. Jobs whose result
depends on the watermark each row saw (the highest event time among all
earlier rows, minus a delay, minus one millisecond) first run this stage:
every micro-batch is treated as a table, each row is stamped with
``watermark_ms`` from a running maximum over the batch in arrival order plus
the maximum carried from earlier batches, and the stamped rows are written
to ``batch_id=N`` folders. The maximum up to batch N is kept beside it, so a
replay of batch N + 1 after a restart recomputes the same stamps and
overwrites the same folder. A second stream reads the stamped folders in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import to_ms
from tidemark.operators.lateness import source_lag_audit
from tidemark.operators.scan import Prefix, keyed_prefix
from tidemark.streaming.io import BATCH_COLUMN, batch_writer, earlier_batch, require_own_sink


def stamp_batch(batch: DataFrame, order: str, time_ms: str, delay_ms: int, carried) -> DataFrame:
    """Rows of one micro-batch with the watermark each saw on arrival."""
    res = keyed_prefix(batch, [], order, {"__hi": Prefix("max", F.col(time_ms), inclusive=False)})
    hi = F.greatest(F.col("__hi"), F.lit(carried).cast("long")) if carried is not None else F.col("__hi")
    return res.withColumn("watermark_ms", hi - F.lit(delay_ms + 1)).drop("__hi")


def stamp_watermarks(
    stream: DataFrame,
    order: str,
    time_ms: str,
    out_path: str,
    checkpoint: str,
    delay: int | str = 0,
    keep=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stamping stage; ``keep`` optionally filters stamped rows
    (a function of the stamped batch) before they are written."""
    require_own_sink(stream.sparkSession, checkpoint, out_path)
    delay_ms = to_ms(delay)
    maxima = f"{out_path}_maxima"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            earlier = earlier_batch(spark, maxima, batch_id)
            carried = earlier.first()["hi"] if earlier else None
            stamped = stamp_batch(batch, order, time_ms, delay_ms, carried)
            if keep is not None:
                stamped = keep(stamped)
            stamped.write.mode("overwrite").parquet(f"{out_path}/{BATCH_COLUMN}={batch_id}")
            highest = F.greatest(F.max(time_ms), F.lit(carried).cast("long"))
            batch.agg(highest.alias("hi")).write.mode("overwrite").parquet(
                f"{maxima}/{BATCH_COLUMN}={batch_id}"
            )
        finally:
            batch.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def stamp_slowest_watermarks(
    stream: DataFrame,
    source: str,
    sources: Sequence[str],
    order: str,
    time_ms: str,
    out_path: str,
    checkpoint: str,
    delay: int | str = 0,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """The same for several ``sources`` in one stream, of which the slowest holds the watermark back.

    The watermark is null until each of ``sources`` has sent a row, so a silent
    one holds everything open. Further sources join with their first row.
    """
    require_own_sink(stream.sparkSession, checkpoint, out_path)
    highest_path = f"{out_path}_maxima"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        highest = earlier_batch(spark, highest_path, batch_id)
        if highest is None:
            highest = spark.createDataFrame([(s, None) for s in sources], f"{source} string, {time_ms} long")
        batch.persist()
        try:
            # What the sources had sent before comes first; such a row has no order.
            known = batch.select("*", F.lit(False).alias("_earlier")).unionByName(
                highest.select(source, time_ms, F.lit(True).alias("_earlier")), allowMissingColumns=True
            )
            stamped = source_lag_audit(known, source, order, time_ms, delay).where("not _earlier").select(
                *batch.columns, "watermark_ms"
            )
            batch_writer(out_path)(keep(stamped) if keep else stamped, batch_id)
            both = highest.unionByName(batch.select(source, time_ms))
            batch_writer(highest_path)(both.groupBy(source).agg(F.max(time_ms).alias(time_ms)), batch_id)
        finally:
            batch.unpersist()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
        .trigger(availableNow=True).start()
    )
