"""Where, when and with which others species are reported.

Both reports need a number for very many combinations of species, so no row is
made for one species of one checklist.  A task turns its checklists into a
matrix with a column per species, adds the columns up at once, and passes on
whole arrays of counts; arrays with the same key are then added one by one.  What
is shuffled depends on the number of tasks, not on how many checklists share a
species.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators.latest import NOT_REPORTED, REPORTED, field, latest_checklists, species_marks
from plumage.spec import SPECIES_FIRST, SPECIES_LAST

SPECIES = SPECIES_LAST - SPECIES_FIRST + 1
STATE, DAY = 9, 6


def mark_matrix(marks: pa.Array) -> np.ndarray:
    """One row of letters for each checklist."""
    return np.frombuffer("".join(marks.to_pylist()).encode(), np.uint8).reshape(len(marks), SPECIES)


def summed_counts(partial: DataFrame, keys: list[str]) -> DataFrame:
    """``partial`` with the ``counts`` of equal keys added up.

    ``counts`` packs an array of longs.  A task holds one sum at a time.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, np.zeros(0, np.int64)
        for batch in batches:
            for *key, counts in zip(*(batch.column(c).to_pylist() for c in [*keys, "counts"])):
                counts = np.frombuffer(counts, np.int64)
                if key == at:
                    total = total + counts
                    continue
                if at is not None:
                    yield one(at, total)
                at, total = key, counts
        if at is not None:
            yield one(at, total)

    def one(key: list, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{**dict(zip(keys, key)), "counts": total.tobytes()}], schema)

    types = {"int": pa.int32(), "string": pa.string()}
    schema = pa.schema([(c, types[t]) for c, t in partial.select(*keys).dtypes] + [("counts", pa.binary())])
    return partial.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "counts").mapInArrow(add, partial.select(*keys, "counts").schema)


def species_names(dictionary: DataFrame, position: str, name: str) -> DataFrame:
    """The names of the species; one row per field position, whatever the size of the data."""
    species = dictionary.where(F.col("position").between(SPECIES_FIRST, SPECIES_LAST))
    return F.broadcast(species.select(F.col("position").cast("int").alias(position), F.col("name").alias(name)))


def found_together(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every pair of species reported on one checklist, with how often and how exclusively.

    ``together`` counts the checklists that report both, ``either`` those that
    report at least one, and ``overlap`` is their ratio.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SPECIES, SPECIES), np.int64)
        for batch in batches:
            # Floats hold the counts of one batch exactly.
            reported = (mark_matrix(batch.column("marks")) == ord(REPORTED)).astype(np.float32)
            total += (reported.T @ reported).astype(np.int64)
        found = np.flatnonzero(np.diagonal(total))
        yield pa.RecordBatch.from_arrays([pa.array(found + SPECIES_FIRST, pa.int32()), pa.array([total[i].tobytes() for i in found], pa.binary())], ["position_a", "counts"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, counts in zip(batch.column("position_a").to_pylist(), batch.column("counts").to_pylist()):
                counts = np.frombuffer(counts, np.int64)
                others = np.flatnonzero(counts)
                others = others[others >= position - SPECIES_FIRST]
                columns = [pa.array(np.full(len(others), position), pa.int32()), pa.array(others + SPECIES_FIRST, pa.int32()), pa.array(counts[others])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(others), counts[position - SPECIES_FIRST]))], ["position_a", "position_b", "together", "reports_a"])

    marks = latest_checklists(lines, SPECIES_LAST, marks=species_marks()).select("marks")
    counted = summed_counts(marks.mapInArrow(count, "position_a int, counts binary"), ["position_a"])
    found = counted.mapInArrow(pairs, "position_a int, position_b int, together long, reports_a long")
    # A species paired with itself tells its reports; there are at most as many such rows as species.
    alone = found.where("position_a = position_b").select("position_b", F.col("reports_a").alias("reports_b"))
    both = found.where("position_a < position_b").join(F.broadcast(alone), "position_b")
    named = both.join(species_names(dictionary, "position_a", "species_a"), "position_a", "left").join(species_names(dictionary, "position_b", "species_b"), "position_b", "left")
    either = F.col("reports_a") + F.col("reports_b") - F.col("together")
    return named.select("position_a", "position_b", "species_a", "species_b", "together", either.alias("either"), (F.col("together") / either).alias("overlap"))


def calendar(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """How often each species is reported in each state and week of the year, over all years.

    ``checklists`` counts those that say whether the species was there.  Weeks
    have seven days from 1 January; checklists without a day of the year are left
    out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], np.ndarray] = defaultdict(lambda: np.zeros((2, SPECIES), np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = mark_matrix(batch.column("marks"))
            weeks = list(zip(batch.column("state").to_pylist(), batch.column("week").to_pylist()))
            known = (marks == ord(REPORTED)) | (marks == ord(NOT_REPORTED))
            order = sorted(range(len(weeks)), key=weeks.__getitem__)
            starts = [i for i, at in enumerate(order) if not i or weeks[at] != weeks[order[i - 1]]]
            for place, values in enumerate((known, marks == ord(REPORTED))):
                for start, summed in zip(starts, np.add.reduceat(values[order].astype(np.int64), starts)):
                    totals[weeks[order[start]]][place] += summed
        keys = list(totals)
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in keys], pa.string()), pa.array([w for _, w in keys], pa.int32()), pa.array([totals[k].tobytes() for k in keys], pa.binary())], ["state", "week", "counts"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for state, week, counts in zip(*(c.to_pylist() for c in batch.columns)):
                known, reported = np.frombuffer(counts, np.int64).reshape(2, SPECIES)
                found = np.flatnonzero(reported)
                columns = [pa.array([state] * len(found), pa.string()), pa.array(np.full(len(found), week), pa.int32()), pa.array(found + SPECIES_FIRST, pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(known[found]), pa.array(reported[found])], ["state", "week", "position", "checklists", "reported"])

    latest = latest_checklists(lines, SPECIES_LAST, marks=species_marks(), state=field(STATE), day_text=field(DAY))
    day = F.col("day_text").cast("double")
    dated = latest.withColumn("day", day).where(day.between(1, 366) & (day == F.floor(day)))
    weeks = dated.select("state", (F.floor((F.col("day") - 1) / 7) + 1).cast("int").alias("week"), "marks")
    counted = summed_counts(weeks.mapInArrow(count, "state string, week int, counts binary"), ["state", "week"])
    found = counted.mapInArrow(spread, "state string, week int, position int, checklists long, reported long")
    named = found.join(species_names(dictionary, "position", "species"), "position", "left")
    return named.select("state", "week", "position", "species", "checklists", "reported", (F.col("reported") / F.col("checklists")).alias("frequency"))
