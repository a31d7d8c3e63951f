"""Fixed-size tables of counts over a whole corpus.

Each task adds what it reads to one array; the arrays are cut into blocks,
summed block by block on the cluster, and only the finished table, whose size
does not depend on the corpus, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch, text_slices
from plumage.sources.workspace import new_folder

BLOCK = 1 << 13
# Partial blocks that one task adds up at a time.
FAN_IN = 256


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to a new folder and read back."""
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def corpus_counts(rows: DataFrame, slots: int, add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum over all rows of what ``add(batch, counts)`` adds to a ``counts`` array of ``slots`` numbers."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.int64)
        for part in text_slices(batches):
            add(part, counts)
        starts = [s for s in range(0, slots, BLOCK) if counts[s : s + BLOCK].any()]
        yield record_batch("start counts", pa.array(starts, pa.int64()), pa.array([counts[s : s + BLOCK].tobytes() for s in starts], pa.binary()))

    def total(blocks: pa.Table) -> pa.Table:
        summed = sum(np.frombuffer(b.as_py(), np.int64) for b in blocks.column("counts"))
        return pa.table({"start": blocks.column("start")[:1], "counts": pa.array([summed.tobytes()], pa.binary())})

    schema = "start long, counts binary"
    partial = rows.mapInArrow(tally, schema).withColumn("part", F.floor(F.spark_partition_id() / FAN_IN))
    summed = partial.groupBy("start", "part").applyInArrow(lambda t: total(t.drop(["part"])), schema)
    counts = np.zeros(slots, np.int64)
    for row in summed.groupBy("start").applyInArrow(total, schema).collect():
        counts[row["start"] : row["start"] + BLOCK] = np.frombuffer(row["counts"], np.int64)
    return counts
