"""Helpers for operators that run Python over Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Text handled at once inside a task; bounds a Python worker's memory
# whatever the size of the batches that Spark sends.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut the batches into runs of rows with about ``max_bytes`` of text each.

    A text longer than that forms a slice of its own: rows are never cut.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            base = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def record_batch(names: str, *columns) -> pa.RecordBatch:
    """A batch from space-separated column names and their arrays."""
    arrays = [c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names=names.split())


def at_most_each(rows: DataFrame, label: str, most: int, *order: str) -> DataFrame:
    """At most ``most`` rows of each value of ``label``, picked by a hash of the ``order`` columns.

    ``label`` holds the classes of a classifier, so it has few values.  Of a
    large class, only the lowest hashes, about four times as many as wanted,
    are ranked: no task sorts a whole class.
    """
    sizes = rows.groupBy(label).agg(F.count("*").alias("_size"))
    draw = F.xxhash64(*order)
    place = F.row_number().over(Window.partitionBy(label).orderBy(draw, *order))
    low = rows.join(F.broadcast(sizes), label).where((draw / F.lit(2.0**64) + 0.5) * F.col("_size") < 4 * most)
    return low.withColumn("_place", place).where(F.col("_place") <= most).select(*rows.columns)
