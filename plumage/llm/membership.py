"""Fixed-size filters: whether a number may be in a table of any size.

A filter is one bit for each possible ending of a number.  It answers yes for
every number in the table and for some others, so it only saves moving rows that
a later join would drop.  Its size doesn't depend on the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
# Bits in one of Spark's bitmaps.
BITMAP = 1 << 15


@dataclass
class Filter:
    bits: np.ndarray

    def may_hold(self, numbers: np.ndarray) -> np.ndarray:
        slot = numbers.view(np.uint64) % np.uint64(SLOTS)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def filter_of(rows: DataFrame, column: str) -> Filter:
    """The filter of a column of longs; at most ``SLOTS / BITMAP`` bitmaps reach the driver."""
    slot = F.col(column).bitwiseAND(F.lit(SLOTS - 1)) + 1
    maps = rows.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for row in maps.collect():
        start = (row["at"] - 1) * (BITMAP // 8)
        bits[start : start + BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return Filter(bits)
