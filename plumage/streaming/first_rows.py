"""The first row of each key in a stream, however late others arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Rows gathered before they are compared with the first ones so far.
ROWS_AT_ONCE = 50_000


def first_of_each(stream: DataFrame, key: str, order: list[str]) -> DataFrame:
    """For each value of ``key``, its first row by ``order`` in the batch where it first appears.

    Each task cuts its keys' rows of a batch down to the first ones, whole
    columns at a time.  Keys seen in earlier batches stay in the state store; a
    key without a value counts as one.
    """

    def firsts(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order]))
        places = pa.table({"key": rows[key], "place": np.arange(len(rows))})
        return rows.take(places.group_by("key").aggregate([("place", "min")])["place_min"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, parts, waiting = None, [], 0
        for batch in batches:
            parts.append(batch)
            waiting += batch.num_rows
            # Waiting for as many rows as are kept makes the work grow with the rows alone.
            if waiting >= max(ROWS_AT_ONCE, len(best) if best else 0):
                best = firsts(pa.Table.from_batches([*(best.to_batches() if best else []), *parts]))
                parts, waiting = [], 0
        if waiting:
            best = firsts(pa.Table.from_batches([*(best.to_batches() if best else []), *parts]))
        if best:
            yield from best.to_batches(max_chunksize=10_000)

    return stream.repartition(key).mapInArrow(first, stream.schema).dropDuplicates([key])
