"""Nearest vectors by inner product, with multi-index hashing of binary codes.

Vectors are turned by rotations learned on a sample (iterative quantisation)
and each coordinate's sign becomes one bit.  A code is split into bytes and
each byte position has its own index.  Two codes within a Hamming radius agree
up to a known number of bits in at least one byte (pigeonhole), so looking up
all near values of each byte finds every code within the radius; those are then
ranked by their exact inner products.

Rows are dealt into blocks of bounded size; every block of queries meets every
block of rows in a task of its own, and only the best of each pair travel on.
Lengths may differ: for the codes, a coordinate is added that makes the
nearest direction the one with the largest inner product.

Vectors that are null, zero, of an unusual length or hold a null or non-finite
component take no part.  Rows that repeat an id count as further candidates
for other queries, never for their own id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 128
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Learned rotations, and the Hamming radius that holds near neighbours."""

    longest: float
    mean: np.ndarray
    rotation: np.ndarray
    radius: int = BITS

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of stored vectors, one row of bytes each."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
        return self.signs(np.hstack([scaled, rest]))

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return self.signs(np.hstack([unit, np.zeros((len(unit), 1))]))

    def signs(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(vectors: np.ndarray, longest: float, nearest: int, share: float = 0.99) -> Codes:
    """Rotations by iterative quantisation, and the radius with ``share`` of the sample's neighbours."""
    scaled = vectors / longest
    points = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])
    mean = points.mean(axis=0)
    centred = points - mean
    width = centred.shape[1]
    kept = min(width, BITS)
    axes = np.linalg.svd(centred.T @ centred)[0][:, :kept]
    flat = centred @ axes
    rotations, made, rng = [], 0, np.random.default_rng(11)
    while made < BITS:
        turn = np.linalg.qr(rng.normal(size=(kept, kept)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        rotations.append(axes @ turn)
        made += kept
    codes = Codes(longest, mean, np.hstack(rotations)[:, :BITS])
    own, asked = codes.rows(vectors), vectors[:200]
    apart = np.bitwise_count(codes.queries(asked)[:, None, :] ^ own[None]).sum(axis=2, dtype=np.int64)
    near = np.argsort(-(asked @ vectors.T), axis=1)[:, : nearest + 1]
    codes.radius = int(np.quantile(np.take_along_axis(apart, near, 1), share))
    return codes


class CodeIndex:
    """An index of the rows' codes for each byte position."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T.astype(np.int64)])
        self.near: dict[tuple[int, int, int], np.ndarray] = {}

    def with_byte_near(self, place: int, value: int, radius: int) -> np.ndarray:
        """Rows whose byte at ``place`` differs from ``value`` in at most ``radius`` bits."""
        key = (place, value, radius)
        if key not in self.near:
            probes = np.flatnonzero(BYTE_DISTANCE[np.arange(256) ^ value] <= radius)
            starts = self.starts[place]
            self.near[key] = np.concatenate([self.order[starts[p] : starts[p + 1], place] for p in probes])
        return self.near[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        places = len(code)
        each, more = divmod(radius, places)
        hit = np.zeros(len(self.codes), bool)
        for place, value in enumerate(code):
            own = each - (place > more)
            if own >= 0:
                hit[self.with_byte_near(place, int(value), own)] = True
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def best_in_block(codes: Codes, nearest: int, query_ids, queries, ids, vectors) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query the ids and scores of its best rows; the radius grows where it holds too few."""
    index = CodeIndex(codes.rows(vectors))
    found = []
    for query_id, query, code in zip(query_ids, queries, codes.queries(queries)):
        radius = codes.radius
        while True:
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            if len(rows) >= nearest or radius >= BITS:
                break
            radius = min(BITS, radius + BITS // 16)
        scores = (vectors[rows] * query).sum(axis=1)
        if len(rows) > 4 * nearest:
            high = scores >= np.partition(scores, -nearest)[-nearest]
            rows, scores = rows[high], scores[high]
        best = np.lexsort((ids[rows], -scores))[:nearest]
        found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``v`` (array of doubles) and ``length`` of the vectors that take part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("v") > 0) & whole).withColumn("length", length).where("length > 0")


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = 20, block_rows: int = 8192, sample_rows: int = 5000) -> DataFrame:
    """The ``nearest`` rows of largest inner product for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  The codes are learned on at most ``sample_rows`` vectors;
    every row is indexed.
    """
    usable = usable_vectors(vectors)
    sizes = usable.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("rows"), F.sum(F.expr(is_query).cast("long")).alias("queries"), F.max("length").alias("longest"))
    usual = sizes.orderBy(F.desc("rows"), "width").first()
    result = "query_id long, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = usable.where(F.size("v") == usual["width"]).select("vec_id", "v")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    codes = learn_codes(matrix(sample.column("v").combine_chunks()), usual["longest"], nearest)
    row_blocks, query_blocks = -(-usual["rows"] // block_rows), max(1, -(-(usual["queries"] or 0) // block_rows))

    def block(blocks: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    stored = rows.select("*", block(row_blocks).alias("r"), every(query_blocks).alias("q"))
    asked = rows.where(is_query).select("*", every(row_blocks).alias("r"), block(query_blocks).alias("q"))

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        parts = []
        if queries.num_rows and found.num_rows:
            parts = best_in_block(codes, nearest, ids_of(queries), matrix(queries.column("v").combine_chunks()), ids_of(found), matrix(found.column("v").combine_chunks()))
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = asked.groupBy("r", "q").cogroup(stored.groupBy("r", "q")).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def ids_of(table: pa.Table) -> np.ndarray:
    return table.column("vec_id").to_numpy()


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks() if lists.num_chunks != 1 else lists.chunk(0)
    return lists.flatten().to_numpy().reshape(len(lists), -1)
