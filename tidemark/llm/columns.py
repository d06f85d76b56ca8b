"""Arrow columns as numpy arrays, in pieces of bounded size; and parts for common keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return np.zeros(0, np.uint8), offsets - first
    return np.frombuffer(data, np.uint8, last - first, first), offsets - first


def pieces(
    batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that a piece holds about ``max_bytes`` of text.

    A longer text is a piece of its own. Working memory then follows the
    longest text, not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + max_bytes, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows, width = len(matrix), matrix.dtype.itemsize * (matrix.shape[1] if matrix.ndim > 1 else 1)
    offsets = np.arange(rows + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(
        pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    )


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column: ``counts[i]`` consecutive values for row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def spread(df: DataFrame, *columns: str) -> Column:
    """A part for each row by a hash of ``columns``.

    A join or a group on a common key and this part spreads the key over all
    tasks. There are several parts for each, since some tasks get more of them than others.
    """
    parts = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")
