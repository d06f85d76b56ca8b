"""User-supplied functions: map, filter, flat-map, set-up/tear-down maps,
mergeable aggregates and keyed processors.

Everything runs in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``); no function is called through the row-at-a-time UDF
path. Built-in column expressions should be preferred whenever they can say
the same thing.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


#: A task of an aggregate hands its accumulators on when it has more than so many.
MAX_OPEN_KEYS = 100_000


def _callable_of(fn: Any, method: str) -> Callable:
    """A lambda or plain function as is; an object through its ``method``."""
    if hasattr(fn, method):
        return getattr(fn, method)
    if callable(fn):
        return fn
    raise TypeError(f"expected a callable or an object with .{method}()")


def map_udf(
    df: DataFrame, fn: Any, return_type: DataType | str, columns: Sequence[str], out: str = "value",
    vectorized: bool = False,
) -> DataFrame:
    """Add ``out`` = ``fn(*values)`` for every row.

    ``fn`` is a lambda, a function or an object with ``map``. With
    ``vectorized`` it receives whole pandas Series and returns one.
    """
    f = _callable_of(fn, "map")
    udf = _vectorized(f, return_type) if vectorized else F.udf(lambda *v: f(*v), return_type, useArrow=True)
    return df.withColumn(out, udf(*[F.col(c) for c in columns]))


def filter_udf(df: DataFrame, fn: Any, columns: Sequence[str], vectorized: bool = False) -> DataFrame:
    """Rows for which ``fn(*values)`` is true.

    ``fn`` is a lambda, a function or an object with ``filter`` (for
    example one configured with a parameter). Null or false drops the row.
    """
    f = _callable_of(fn, "filter")
    if vectorized:
        udf = _vectorized(lambda *series: f(*series).fillna(False).astype(bool), "boolean")
    else:
        udf = F.udf(lambda *v: bool(f(*v)), "boolean", useArrow=True)
    return df.where(udf(*[F.col(c) for c in columns]))


def flat_map_udf(
    df: DataFrame, fn: Any, schema: StructType | str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Zero or more output rows per input row.

    ``fn`` (or its ``flat_map``) takes one row as a dict of ``columns`` and
    returns an iterable of tuples matching ``schema``.
    """
    f = _callable_of(fn, "flat_map")
    cols = list(columns or df.columns)
    types = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for rec in batch.to_pylist() for row in f(rec)]
            columns = zip(*rows) if rows else ([] for _ in types)
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    return df.select(*cols).mapInArrow(run, schema)


def register_table_function(spark: SparkSession, name: str, fn: Any, schema: StructType | str, arguments: Sequence[str]) -> None:
    """Let SQL call ``fn``, as given to ``flat_map_udf``, as the table function ``name``.

    It takes one value for each of ``arguments``, which are the keys of the
    dict that ``fn`` gets, and is called for each row of a table in
    ``FROM table, LATERAL name(...)``.
    """
    f, keys = _callable_of(fn, "flat_map"), list(arguments)

    class TableFunction:
        def eval(self, *values: Any) -> Iterator[tuple]:
            yield from f(dict(zip(keys, values, strict=True)))

    spark.udtf.register(name, F.udtf(TableFunction, returnType=schema))


def _vectorized(f: Callable, return_type: DataType | str) -> Callable:
    def apply(*series: pd.Series) -> pd.Series:
        return f(*series)

    return F.pandas_udf(apply, return_type)


def _isna(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


class TaskFunction(Protocol):
    """A map with a life cycle: ``open`` once per task, ``map`` per batch,
    ``close`` once per task, also after a failure."""

    def open(self) -> None: ...
    def map(self, batch: pd.DataFrame) -> pd.DataFrame: ...
    def close(self) -> None: ...


def map_with_setup(df: DataFrame, factory: Callable[[], TaskFunction], schema: StructType | str) -> DataFrame:
    """Map with per-task set-up and tear-down (connections, models, caches).

    ``factory`` builds a fresh function object inside each task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = factory()
        fn.open()
        try:
            for pdf in batches:
                yield fn.map(pdf)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


class Aggregator(Protocol):
    """A mergeable accumulator: a tuple built by ``create``, grown by ``add``
    over a batch of values, combined by ``merge`` and finished by ``result``."""

    def create(self) -> tuple: ...
    def add(self, acc: tuple, values: pd.Series) -> tuple: ...
    def merge(self, a: tuple, b: tuple) -> tuple: ...
    def result(self, acc: tuple) -> Any: ...


def aggregate_udf(
    df: DataFrame,
    key: str,
    value: str,
    agg: Aggregator,
    acc_schema: str,
    result_schema: str,
) -> DataFrame:
    """Per-key user aggregate in two phases, like a built-in partial aggregate.

    Each task folds its rows into one accumulator per key (``mapInPandas``);
    only accumulators cross the shuffle, hash-partitioned by key, and each
    task merges the partials of its keys in sorted order, one key at a time. A
    hot key therefore costs a few small rows per task, never a large group,
    and neither phase holds more than ``MAX_OPEN_KEYS`` keys and one batch.
    ``acc_schema`` names the accumulator fields; ``result_schema`` the
    fields ``result`` returns (as a tuple).
    """
    spark = df.sparkSession
    kdt = dict(df.dtypes)[key]
    acc_names = spark.createDataFrame([], acc_schema).columns
    res_names = spark.createDataFrame([], result_schema).columns

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, vals in pdf.groupby(key, sort=False, dropna=False)[value]:
                k = None if _isna(k) else k
                accs[k] = agg.add(accs.get(k, agg.create()), vals)
            if len(accs) > MAX_OPEN_KEYS:
                yield pd.DataFrame.from_records([(k, *acc) for k, acc in accs.items()], columns=[key, *acc_names])
                accs = {}
        yield pd.DataFrame.from_records([(k, *acc) for k, acc in accs.items()], columns=[key, *acc_names])

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, merged = None, None
        for pdf in batches:
            rows = []
            for k, *acc in pdf[[key, *acc_names]].itertuples(index=False, name=None):
                k = None if _isna(k) else k
                if merged is not None and k != current:
                    rows.append((current, *agg.result(merged)))
                    merged = None
                current, merged = k, agg.merge(agg.create() if merged is None else merged, tuple(acc))
            yield pd.DataFrame.from_records(rows, columns=[key, *res_names])
        last = [] if merged is None else [(current, *agg.result(merged))]
        yield pd.DataFrame.from_records(last, columns=[key, *res_names])

    partials = df.select(key, value).mapInPandas(partial, f"{key} {kdt}, {acc_schema}")
    return partials.repartition(key).sortWithinPartitions(key).mapInPandas(final, f"{key} {kdt}, {result_schema}")


def fold_udf(
    df: DataFrame, key: str, order: str, value: str, fn: Callable[[Any, Any], Any], out: str = "folded"
) -> DataFrame:
    """Per key, ``fn(result so far, value)`` over the rows in ``order``; every step is a row.

    The first value passes unchanged. ``out`` has the type of ``value``.
    ``fn`` need not be associative, so a key's rows are folded one after the
    other in one task, which holds one result and one batch, however many
    rows the key has. Returns ``key``, ``order`` and ``out``.
    """
    schema = df.select(key, order, F.col(value).alias(out)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, result, started = None, None, False
        for batch in batches:
            steps = []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                result = fn(result, v) if started and k == current else v
                current, started = k, True
                steps.append(result)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(steps, batch.column(2).type)], schema.names)

    return df.select(key, order, value).repartition(key).sortWithinPartitions(key, order).mapInArrow(run, schema)


class Timers:
    """The times at which a key's processor wants to be woken, each of them once."""

    def __init__(self, pending: Iterable[int] = ()) -> None:
        self._queue = sorted(pending)
        self._pending = set(self._queue)

    def pending(self) -> list[int]:
        return list(self._pending)

    def add(self, when: int) -> None:
        if when not in self._pending:
            self._pending.add(when)
            heapq.heappush(self._queue, when)

    def discard(self, when: int) -> None:
        self._pending.discard(when)

    def next_until(self, now: int) -> int | None:
        """Takes out the earliest pending time that is not after ``now``."""
        while self._queue and self._queue[0] <= now:
            when = heapq.heappop(self._queue)
            if when in self._pending:
                self._pending.remove(when)
                return when
        return None


class KeyedProcessor(Protocol):
    """User logic with keyed state and timers.

    ``process(key, row, state, timers)`` handles one row (a dict) and returns
    output tuples; with two inputs, rows of the second go to
    ``process_other`` instead. ``on_timer(key, when, state, timers)`` runs when
    the clock reaches a time given to ``timers.add``. ``state`` is a dict that
    belongs to the key.
    """

    def process(self, key: Any, row: dict, state: dict, timers: Timers) -> Iterable[tuple]: ...
    def process_other(self, key: Any, row: dict, state: dict, timers: Timers) -> Iterable[tuple]: ...
    def on_timer(self, key: Any, when: int, state: dict, timers: Timers) -> Iterable[tuple]: ...


class ConnectedInputs:
    """One or two inputs as one, each row with its ``key``, ``order``, ``clock`` and ``side``."""

    def __init__(self, key: str, order: str, clock: str, *inputs: DataFrame) -> None:
        self.names = [df.columns for df in inputs]
        sides = [
            df.select(
                F.col(key).alias("key"), F.col(order).alias("order"), F.col(clock).alias("clock"), F.lit(side).alias("side"),
                *(F.col(c).alias(f"side{side}_{i}") for i, c in enumerate(df.columns)),
            )
            for side, df in enumerate(inputs)
        ]
        self.rows = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1], allowMissingColumns=True)


def handle_row(processor: KeyedProcessor, names: list[list[str]], row: dict, state: dict, timers: Timers) -> Iterator[tuple]:
    """What the processor returns for a row of ``ConnectedInputs``, after the timers that the row's clock has reached."""
    key, side, now = row["key"], row["side"], row["clock"]
    while now is not None and (when := timers.next_until(now)) is not None:
        yield from processor.on_timer(key, when, state, timers)
    own = {c: row[f"side{side}_{i}"] for i, c in enumerate(names[side])}
    yield from (processor.process_other if side else processor.process)(key, own, state, timers)


def keyed_process(
    df: DataFrame,
    key: str,
    order: str,
    clock: str,
    processor_factory: Callable[[], KeyedProcessor],
    schema: StructType | str,
    other: DataFrame | None = None,
) -> DataFrame:
    """Run a keyed processor over each key's rows in ``order`` (table form).

    ``other`` is a second input with the same three columns and any others.
    Rows of both come in one order and share the key's state and timers; of
    two rows with equal order, the one of the first input comes first.

    ``clock`` is the column that stands for time: before a row is handled,
    every timer of its key at or before its clock value fires, in time
    order; timers still pending after a key's last row are dropped, as a
    stopped job's would be. A null clock fires none. Rows are hash-partitioned
    by key and sorted, and each task streams its keys' rows through the
    processor, so memory holds one key's state, not its rows.
    """
    inputs = ConnectedInputs(key, order, clock, df, *([] if other is None else [other]))
    names = inputs.names
    types = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, current, state, timers = processor_factory(), None, None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if state is None or row["key"] != current:
                    current, state, timers = row["key"], {}, Timers()
                out += handle_row(processor, names, row, state, timers)
            columns = zip(*out) if out else ([] for _ in types)
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    return inputs.rows.repartition("key").sortWithinPartitions("key", "order", "side").mapInArrow(run, schema)
