"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents are linked when their sets of word n-grams have a Jaccard
similarity of at least ``percent`` hundredths.  The join works on prefixes: with
n-grams ordered from rare to frequent, similar sets share one of their first
few.

* Equal sets are collapsed to one document.
* Documents with the same prefix and size form a group; only groups are joined.
* For every n-gram, groups are first compared with the one that has it earliest.
  Members that prove similar are then one component, and what remains to be
  compared are pairs across components only: a large cluster of near copies
  costs about one comparison per copy, not one per pair.
* Pairs of groups are expanded to their members and verified on whole sets.

The order comes from a table of counts of fixed size; it affects speed, never
the result.  N-grams are compared by 64-bit digests.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
with fewer words than an n-gram is one n-gram; null texts and texts without
words have none and are linked with nothing.  Rows that repeat an id count as
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch, text_slices
from plumage.llm.components import components
from plumage.llm.count_tables import corpus_counts, written
from plumage.llm.membership import filter_of
from plumage.llm.word_digests import OTHER_STEP, STEP, digests, mix, sequence_digests

COUNT_SLOTS = 1 << 20


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted digests of a text's distinct runs of ``size`` words."""
    words = digests(text.encode().lower().split()) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    return np.unique(sequence_digests(words, min(size, len(words))) + np.uint64(min(size, len(words))))


def needed(size: Column, other: Column, percent: int) -> Column:
    """Fewest common n-grams of two similar sets of these sizes."""
    return F.ceil(F.lit(percent) * (size + other) / F.lit(100 + percent) - 1e-9)


def sized_alike(size: Column, other: Column, percent: int) -> Column:
    return F.least(size, other) * 100 >= F.greatest(size, other) * percent


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (set size), ``same`` and ``same2`` (digest of the set), ``head`` (digest of the prefix) and ``prefix``."""

    def add(part: pa.RecordBatch, counts: np.ndarray) -> None:
        for text in part.column("text").to_pylist():
            np.add.at(counts, (shingles(text, size) % np.uint64(COUNT_SLOTS)).astype(np.int64), 1)

    shared = docs.sparkSession.sparkContext.broadcast(corpus_counts(docs.select("text"), COUNT_SLOTS, add).astype(np.float32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for part in text_slices(batches):
            rows, prefixes = [], []
            for text in part.column("text").to_pylist():
                found = shingles(text, size)
                n = len(found)
                length = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((found, counts[(found % np.uint64(COUNT_SLOTS)).astype(np.int64)]))
                prefix = found[order[:length]]
                prefixes.append(prefix.view(np.int64))
                same = [int(np.bitwise_xor.reduce(mix(found * step))) if n else 0 for step in (STEP, OTHER_STEP)]
                head = int(np.bitwise_xor.reduce(mix(prefix * OTHER_STEP))) if n else 0
                rows.append((n, *same, head))
            numbers = np.array(rows, np.uint64).view(np.int64)
            yield record_batch("doc_id n same same2 head prefix", part.column("doc_id"), *numbers.T.copy(), pa.array(prefixes, pa.list_(pa.int64())))

    return docs.mapInArrow(sign, "doc_id long, n long, same long, same2 long, head long, prefix array<long>")


def packed_texts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc`` and ``packed`` (its text, a third as large as its n-grams) of the documents in ``pairs``, and of a few others."""
    chosen = docs.sparkSession.sparkContext.broadcast(filter_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), "doc"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=5).compress
        for part in text_slices(batches):
            part = part.filter(pa.array(chosen.value.may_hold(part.column("doc_id").to_numpy())))
            yield record_batch("doc packed", part.column("doc_id"), pa.array([squeeze(t.encode()) for t in part.column("text").to_pylist()], pa.binary()))

    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(pack, "doc long, packed binary")


def similar(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of ``docs`` whose whole sets are similar enough."""
    texts = packed_texts(docs, pairs)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                one, two = (shingles(expand(x.as_py()).decode(), size) for x in (one, two))
                both = np.sort(np.concatenate([one, two]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield record_batch("a b", batch.column("a"), batch.column("b")).filter(pa.array(keep, pa.bool_()))

    with_one = pairs.join(texts.select(F.col("doc").alias("a"), F.col("packed").alias("one")), "a")
    return with_one.join(texts.select(F.col("doc").alias("b"), F.col("packed").alias("two")), "b").select("a", "b", "one", "two").mapInArrow(verify, "a long, b long")


def similar_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    signed = written(signatures(texts, size, percent), "signatures")
    keys = ["n", "same", "same2"]
    distinct = signed.where("n > 0").groupBy(*keys, "head").agg(F.min("doc_id").alias("doc"))
    groups = distinct.groupBy("n", "head").agg(F.min("doc").alias("group"))
    members = written(distinct.join(groups, ["n", "head"]).select("doc", "n", "group"), "group-members")

    prefixes = signed.join(members.where("doc = group").select("group", "n"), (F.col("doc_id") == F.col("group")) & (signed["n"] == members["n"]))
    tokens = prefixes.select("group", signed["n"], F.posexplode("prefix").alias("at", "token"))
    first = tokens.groupBy("token").agg(F.count("*").alias("rows"), F.min(F.struct("at", "n", "group")).alias("first")).where("rows > 1").select("token", "first")
    shared = written(tokens.join(first, "token"), "shared-tokens")

    def may_match(one: str, two: str) -> Column:
        """Sizes and places of a common n-gram, none before it, leave room for enough others."""
        a, b = F.col(f"{one}n"), F.col(f"{two}n")
        room = F.least(a - F.col(f"{one}at"), b - F.col(f"{two}at"))
        return sized_alike(a, b, percent) & (room >= needed(a, b, percent))

    in_groups = members.where("doc <> group")
    to_first = shared.where("group <> first.group").where(may_match("", "first.")).select(F.col("group").alias("a"), F.col("first.group").alias("b"))
    first_pairs = written(to_first.union(in_groups.select("doc", "group")).distinct(), "pairs")
    links = written(similar(first_pairs, texts, size, percent), "links")
    part_of = components(links)

    # What is left: members of different components, in one group or in groups with a common n-gram.
    placed = members.join(part_of, members["doc"] == part_of["node"], "left").select("doc", "n", "group", F.coalesce("component", "doc").alias("part"))
    placed = written(placed, "placed-members")
    cells = placed.select("group", "part").distinct()
    own = placed.where("doc = group").select(F.col("group").alias("leader"), F.col("part").alias("main"))
    listed = shared.join(cells, "group").join(own, F.col("first.group") == F.col("leader")).select("token", "at", "n", "group", "part", "main")
    others = listed.where("part <> main").select("token", *(F.col(c).alias(f"o_{c}") for c in ("at", "n", "group", "part")))
    across = listed.join(others, "token").where("part <> o_part AND (part = main OR part < o_part)").where(may_match("", "o_"))
    cell_pairs = across.select("group", "part", "o_group", "o_part")
    within = cells.join(cells.select("group", F.col("part").alias("o_part")), "group").where("part < o_part").select("group", "part", F.col("group").alias("o_group"), "o_part")
    one = placed.select("group", "part", F.col("doc").alias("a"))
    two = placed.select(F.col("group").alias("o_group"), F.col("part").alias("o_part"), F.col("doc").alias("b"))
    rest = cell_pairs.union(within).distinct().join(one, ["group", "part"]).join(two, ["o_group", "o_part"]).select("a", "b")
    more = written(similar(written(rest, "pairs-across"), texts, size, percent), "links-across")
    final = part_of if more.isEmpty() else components(part_of.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    by_set = distinct.join(final, distinct["doc"] == final["node"], "left").select(*keys, F.coalesce("component", "doc").alias("component"))
    result = signed.select("doc_id", *keys).join(by_set, keys, "left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
