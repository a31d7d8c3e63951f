"""Exact top-k search by inner product over weighted terms, with MaxScore.

A row is a list of whole-number weights; its n-th place is the n-th term, and a
shorter list lacks the later terms.  A query's score for a row is the sum over
all terms of the product of both weights.

Rows are dealt into shards.  A shard holds one posting list per term, with the
lowest and the highest weight in it, which bound what the term can add to a
query's score.  Once a query has as many rows as it wants, its lowest score so
far splits the terms: those with small bounds that cannot reach that score
together are non-essential.  Only essential postings are traversed in full; the
other terms, largest bound first, are looked up just for rows that can still
get in.  The shards' best rows are merged at the end.

All arithmetic is exact.  Scores outside the range of a long are ranked right
and returned as the nearest long.  Rows that are null, or hold a null weight, take no part.
A row is never found by a query with its own id; a repeated id is asked once for
each of its different rows, and each row is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch

SHARD_ROWS = 1 << 15
# Postings traversed between two looks at the lowest score that still counts.
RANGE = 1 << 12
# Terms looked up between two rounds of dropping rows that cannot get in.
STEP = 8
LONGS = np.iinfo(np.int64)


class Shard:
    """Posting lists of some rows, with the bounds of every term."""

    def __init__(self, ids: np.ndarray, weights: list[np.ndarray]):
        width = max(map(len, weights), default=0)
        rows = np.zeros((len(ids), width), np.int64)
        for row, own in zip(rows, weights):
            row[: len(own)] = own
        order = np.argsort(ids, kind="stable")
        self.ids, self.postings = ids[order], np.ascontiguousarray(rows[order].T)
        self.low, self.high = self.postings.min(axis=1, initial=0), self.postings.max(axis=1, initial=0)
        self.largest = max([abs(int(x)) for x in (*self.low, *self.high)], default=0)
        self.floats = self.postings.astype(np.float64) if self.largest < 2**53 else None

    def best(self, own_id: int, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``most`` highest rows, smaller ids first among equals."""
        width = min(len(query), len(self.postings))
        reach = self.largest * sum(abs(int(x)) for x in query[:width])
        # Doubles hold whole numbers below 2 ** 53 exactly; larger sums use Python's numbers.
        exact = np.float64 if reach < 2**53 else object
        postings = self.floats if exact is np.float64 and self.floats is not None else self.postings.astype(exact)
        query = query[:width].astype(exact)
        bounds = np.maximum(query * self.low[:width].astype(exact), query * self.high[:width].astype(exact))
        terms = np.argsort(-bounds, kind="stable")
        # What all terms from each place on can add at most.
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], exact(0) if exact is np.float64 else 0)
        found, scores = np.zeros(0, np.int64), np.zeros(0, exact)
        for start in range(0, len(self.ids), RANGE):
            lowest = scores[-1] if len(scores) == most else None
            essential = width if lowest is None else int(np.argmax(rest < lowest)) if (rest < lowest).any() else width
            rows = np.arange(start, min(start + RANGE, len(self.ids)))
            rows = rows[self.ids[rows] != own_id]
            some = terms[:essential]
            partial = (query[some] @ postings[some, start : start + RANGE])[rows - start] if essential else np.zeros(len(rows), exact)
            for at in range(essential, width, STEP):
                able = partial + rest[at] >= lowest
                rows, partial = rows[able], partial[able]
                some = terms[at : at + STEP]
                partial = partial + query[some] @ postings[np.ix_(some, rows)]
            if lowest is not None:
                able = partial >= lowest
                rows, partial = rows[able], partial[able]
            found, scores = np.append(found, self.ids[rows]), np.append(scores, partial)
            order = np.lexsort((found, -scores))[:most] if exact is np.float64 else np.array(sorted(range(len(found)), key=lambda i: (-scores[i], found[i]))[:most], np.int64)
            found, scores = found[order], scores[order]
        return found, scores


def lists(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column as arrays that share its memory."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(values, ends[:-1]) if len(column) else []


def highest_scores(rows: DataFrame, is_query: str, most: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``most`` rows with the highest scores for each query.

    ``rows`` has ``id`` and ``weights``; those where ``is_query`` holds are asked
    against all others.  Ties go to the smaller id.
    """
    usable = rows.select(F.col("id").cast("long").alias("id"), F.col("weights").cast("array<long>").alias("weights"), F.expr(is_query).alias("asked"))
    usable = usable.where("id IS NOT NULL AND weights IS NOT NULL AND forall(weights, w -> w IS NOT NULL)")
    shards = max(1, -(-usable.count() // shard_rows))
    dealt = usable.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "weights")
    asked = usable.where("asked").select("id", "weights").distinct()
    every = asked.select(F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), F.lit(True).alias("asks"), "id", "weights")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's rows come first, then the queries, which pass by in batches."""
        at, ids, weights, shard = None, [], [], None
        for batch in batches:
            numbers, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if numbers[start] != at:
                    at, ids, weights, shard = numbers[start], [], [], None
                own, given = part.column("id").to_numpy(), lists(part.column("weights"))
                if not asks[start]:
                    ids.append(own)
                    weights += given
                    continue
                if shard is None:
                    shard = Shard(np.concatenate(ids) if ids else np.zeros(0, np.int64), weights)
                    ids, weights = [], []
                for number, query in zip(own.tolist(), given):
                    found, scores = shard.best(number, query, most)
                    # Text holds scores of any size until the shards are merged.
                    yield record_batch("query_id asked id score", np.full(len(found), number), pa.array([query.tobytes()] * len(found), pa.binary()), found, pa.array([str(int(s)) for s in scores], pa.string()))

    both = dealt.union(every).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    found = both.mapInArrow(search, "query_id long, asked binary, id long, score string").withColumn("score", F.col("score").cast("decimal(38,0)"))
    place = F.row_number().over(Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "id"))
    held = F.greatest(F.lit(int(LONGS.min)), F.least(F.lit(int(LONGS.max)), "score")).cast("long")
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("query_id", "rank", "id", held.alias("score"))
