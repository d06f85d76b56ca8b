"""Stream sources and exactly-once sinks.

File sources replay folders of Parquet, CSV or text files; a file sink or a
``foreachBatch`` writer that overwrites one folder per batch id makes every
output exactly once across restarts: a replayed batch rewrites the same
folder instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import ROCKSDB_PROVIDER

BATCH_COLUMN = "batch_id"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files under ``path`` as a stream with a declared schema.

    Files are taken oldest first; ``files_per_trigger`` bounds a micro-batch.
    """
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder is there, in any store that Spark can reach."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def require_own_sink(spark: SparkSession, checkpoint: str, *out_paths: str) -> None:
    """Refuses a new checkpoint on a sink that already has batches.

    Batch numbers start over with a new checkpoint, so the batches of the
    earlier job would be overwritten one after the other.
    """
    if not _exists(spark, f"{checkpoint}/metadata"):
        for path in out_paths:
            if _exists(spark, path):
                raise ValueError(f"{path} has the output of another checkpoint; take a new folder or the old checkpoint")


def earlier_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` wrote to a sink that every batch writes to; the first has none."""
    return spark.read.parquet(f"{path}/{BATCH_COLUMN}={batch_id - 1}") if batch_id else None


def batch_writer(out_path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes batch N to ``out_path/batch_id=N``.

    The only thing it ever replaces is that batch folder, written by an
    earlier attempt of the same batch of the same query; this is what makes
    the sink exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{out_path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_with_state(writer: DataStreamWriter, spark: SparkSession, path: str | None = None) -> StreamingQuery:
    """Start a query whose processors keep state, in any session.

    They need the RocksDB state store. A query takes its settings when it
    starts, so the session gets its own value back right after.
    """
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB_PROVIDER)
    try:
        return writer.start(path)
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def start_batches_once(
    df: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``df`` into an exactly-once, batch-keyed folder sink."""
    require_own_sink(df.sparkSession, checkpoint, out_path)
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(
        batch_writer(out_path)
    )
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w
    return start_with_state(w, df.sparkSession)


def earlier_rest(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` left for the next one with ``keep_rest``; the first has none."""
    return earlier_batch(spark, f"{checkpoint}/rest", batch_id)


def keep_rest(rest: DataFrame, checkpoint: str, batch_id: int) -> None:
    """Keep ``rest`` in the checkpoint for the next batch; another attempt of the same batch replaces it."""
    rest.write.mode("overwrite").parquet(f"{checkpoint}/rest/{BATCH_COLUMN}={batch_id}")


def with_rest(batch: DataFrame, rest: DataFrame | None) -> DataFrame:
    """The rows of both; ``is_new`` tells those of ``batch``."""
    new = batch.withColumn("is_new", F.lit(True))
    return new if rest is None else new.unionByName(rest.withColumn("is_new", F.lit(False)), allowMissingColumns=True)


def last_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The last row of each key, without ``is_new``."""
    others = [c for c in rows.columns if c not in (key, "is_new")]
    return rows.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in others])


def start_tables_once(
    df: DataFrame, out_path: str, checkpoint: str,
    step: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]], available_now: bool = True,
) -> StreamingQuery:
    """Start a stream whose micro-batches are handled as tables, into an exactly-once sink.

    ``step`` takes the new rows and what the batch before left over, and gives
    the results and what is left for the next batch. So a busy key is spread
    over all tasks, and a key costs no more than its rows.
    """
    require_own_sink(df.sparkSession, checkpoint, out_path)
    write = batch_writer(out_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        results, rest = step(batch, earlier_rest(batch.sparkSession, checkpoint, batch_id))
        write(results, batch_id)
        keep_rest(rest, checkpoint, batch_id)

    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_file_sink(
    df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, fmt: str = "parquet", processors: bool = False,
) -> StreamingQuery:
    """Start ``df`` into Spark's file sink (exactly once through its commit log).

    ``processors`` says whether ``df`` has stateful processors.
    """
    require_own_sink(df.sparkSession, checkpoint, out_path)
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return start_with_state(w, df.sparkSession, out_path) if processors else w.start(out_path)


def read_batches(spark: SparkSession, out_path: str, schema: str | None = None) -> DataFrame:
    """Everything a batch-keyed sink holds, without the batch column."""
    r = spark.read
    if schema:
        r = r.schema(f"{schema}, {BATCH_COLUMN} bigint")
    return r.parquet(out_path).drop(BATCH_COLUMN)


def await_done(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; only a given ``timeout_s`` stops one that overruns."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
