"""Remove passages that an earlier document already holds, exactly.

A passage is a window of consecutive words of one document.  Every word covered
by a window whose words also stand, in the same order, in a document with a
smaller id is removed; windows are judged on the input, not on what is left.

Consecutive windows that share their minimiser (the word triple with the
smallest digest) overlap in all but one word each, so they travel together as
one string of words, a super-k-mer, to the bucket of that minimiser.  Equal
windows always meet there, where sorting them tells the first document of each.
A super-k-mer that repeats within one task's share of the text travels once.
What the buckets find returns to its places by a join on the super-k-mer's
digest, so a passage that very many documents share is never gathered whole.

Words are runs of anything but ASCII white space.  Null texts have no words;
texts shorter than a window lose none.  Rows that repeat an id count as one
document for the comparison, and each of them is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch, text_slices
from plumage.llm.count_tables import written
from plumage.llm.membership import filter_of
from plumage.llm.word_digests import OTHER_STEP, STEP, digests, mix, sequence_digests, split_words

# Text whose super-k-mers are compared before they travel, and text cut into words at once.
SLICE, PIECE = 4 << 20, 1 << 19
# Buckets of each partition, which are compared one at a time, and windows sorted at once.
BUCKETS_EACH = 8
MAX_SORTED = 2_000_000
# Added to the documents for a while, so it must differ from their own columns.
RANGES = "_removed_ranges_of_words"
NONE = np.iinfo(np.int64).max
INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def super_kmers(texts: list[str | None], window: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of the texts, their digests, and the super-k-mers in them.

    A super-k-mer is a row: text, first word in it, first word here, number of
    windows, minimiser.
    """
    words: list[bytes] = []
    starts = [0]
    for text in texts:
        words += split_words(text)
        starts.append(len(words))
    found = digests(words)
    if len(words) < window:
        return words, found, np.zeros((0, 5), np.int64)
    part = min(3, window)
    smallest = sliding_minimum(sequence_digests(found, part), window - part + 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    whole = text_of[: len(smallest)] == text_of[window - 1 :]
    at = np.flatnonzero(whole)
    if not len(at):
        return words, found, np.zeros((0, 5), np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (at[1:] != at[:-1] + 1) | (text_of[at[1:]] != text_of[at[:-1]])
    first = np.flatnonzero(new)
    begin = at[first]
    texts_at = text_of[begin]
    rows = np.stack([texts_at, begin - np.array(starts)[texts_at], begin, np.diff(np.append(first, len(at))), smallest[begin].view(np.int64)], 1)
    return words, found, rows


def run_digests(windows: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A digest of each super-k-mer, from the digests of its windows in their order.

    Each window is weighed by a power of ``STEP`` for its place; dividing by the
    power of the first place makes equal super-k-mers equal wherever they stand.
    """
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(windows), x, np.uint64)), dtype=np.uint64) for x in (STEP, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(windows * powers[:-1], dtype=np.uint64))
    return mix((sums[begin + counts] - sums[begin]) * inverses[begin] + counts.astype(np.uint64)).view(np.int64)


def distinct_runs(runs: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct run stands with its smallest id, that id and its largest one."""
    order = np.lexsort((least, runs))
    first = np.flatnonzero(np.append(True, runs[order][1:] != runs[order][:-1]))
    one = order[first]
    return one, least[one], np.maximum.reduceat(most[order], first)


def packed_super_kmers(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """``bucket``, ``words`` and ``numbers``: the distinct super-k-mers of each slice of text, packed by bucket.

    Only a small piece of a slice is held as single words at a time.
    """
    squeeze = zstandard.ZstdCompressor(level=5).compress
    for part in text_slices(batches, max_bytes=SLICE):
        found_in, texts = [], []
        for piece in text_slices(iter([part]), max_bytes=PIECE):
            words, found, rows = super_kmers(piece.column("text").to_pylist(), window)
            if not len(rows):
                continue
            ids = piece.column("doc_id").to_numpy()[rows[:, 0]]
            runs = run_digests(sequence_digests(found, window), rows[:, 2], rows[:, 3])
            one, least, most = distinct_runs(runs, ids, ids)
            found_in.append((runs[one], least, most, rows[one, 3], rows[one, 4]))
            texts += [b" ".join(words[b : b + n]) for b, n in zip(rows[one, 2].tolist(), (rows[one, 3] + window - 1).tolist())]
            del words, found, rows
        if not texts:
            continue
        runs, least, most, counts, smallest = map(np.concatenate, zip(*found_in))
        one, least, most = distinct_runs(runs, least, most)
        bucket = (smallest[one].view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
        by_bucket = np.argsort(bucket, kind="stable")
        out = []
        for group in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
            numbers = np.stack([counts[one[group]], least[group], most[group]]).astype(np.int64)
            out.append((int(bucket[group[0]]), squeeze(b" ".join([texts[i] for i in one[group].tolist()])), squeeze(numbers.tobytes())))
        yield record_batch("bucket words numbers", *map(pa.array, zip(*out)))


def bucket_holders(blocks: list[tuple[bytes, bytes]], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests and lengths of a bucket's super-k-mers, and each window's first document if it has several.

    A bucket with very many windows is gone through several times, each time for
    the windows whose digests leave another remainder.
    """
    expand = zstandard.ZstdDecompressor().decompress
    passes = 1 + sum(int(np.frombuffer(expand(numbers), np.int64).reshape(3, -1)[0].sum()) for _, numbers in blocks) // MAX_SORTED
    all_runs, all_counts, holders = [], [], []
    for turn in range(passes):
        parts, start = [], 0
        for text, numbers in blocks:
            counts, least, most = np.frombuffer(expand(numbers), np.int64).reshape(3, -1)
            found = digests(expand(text).split())
            begin = np.cumsum(counts + window - 1) - counts - window + 1
            at = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            one, two = (sequence_digests(found, window, step) for step in (STEP, OTHER_STEP))
            if not turn:
                all_runs.append(run_digests(one, begin, counts))
                all_counts.append(counts)
                holders.append(np.full(len(at), NONE))
            mine = np.flatnonzero(one[at] % np.uint64(passes) == turn) if passes > 1 else np.arange(len(at))
            row = np.repeat(np.arange(len(counts)), counts)[mine]
            parts.append((one[at[mine]], two[at[mine]], least[row], most[row], mine + start))
            start += len(at)
        if not turn:
            holder = np.concatenate(holders)
            holders.clear()
        one, two, least, most, place = map(np.concatenate, zip(*parts))
        del parts
        if not len(one):
            continue
        order = np.lexsort((two, one))
        one, two = one[order], two[order]
        first = np.flatnonzero(np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])))
        lowest = np.minimum.reduceat(least[order], first)
        lowest[lowest == np.maximum.reduceat(most[order], first)] = NONE  # in one document only
        holder[place[order]] = np.repeat(lowest, np.diff(np.append(first, len(order))))
    return np.concatenate(all_runs), np.concatenate(all_counts), holder


def first_holders(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """``run``, ``windows`` and ``holders`` of super-k-mers with windows in more than one document.

    ``run`` is the super-k-mer's digest; ``holders`` packs, for each of its
    windows, the smallest id of the documents that hold it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed_super_kmers(batches, window, buckets)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket, (text, numbers)) for batch in batches for bucket, text, numbers in zip(*(batch.column(c).to_pylist() for c in ("bucket", "words", "numbers"))))
        for _, blocks in groupby(rows, lambda row: row[0]):
            runs, counts, holder = bucket_holders([block for _, block in blocks], window)
            ends = np.cumsum(counts)
            _, distinct = np.unique(runs, return_index=True)
            shared = distinct[np.minimum.reduceat(holder, ends - counts)[distinct] < NONE]
            for some in np.array_split(shared, len(shared) // 20_000 + 1):
                yield record_batch("run windows holders", pa.array(runs[some]), pa.array(counts[some]), pa.array([holder[e - n : e].tobytes() for e, n in zip(ends[some], counts[some])], pa.binary()))

    packed = docs.mapInArrow(pack, "bucket long, words binary, numbers binary")
    dealt = packed.repartition(buckets // BUCKETS_EACH, "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(compare, "run long, windows long, holders binary")


def removed_ranges(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """``doc_id`` and ``ranges``: ``begin`` and ``end`` of the runs of words to remove."""

    holders = written(first_holders(docs, window, buckets), "passage-holders")
    shared = docs.sparkSession.sparkContext.broadcast(filter_of(holders, "run"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where the super-k-mers with shared windows stand."""
        for part in text_slices(batches, max_bytes=PIECE):
            _, found, rows = super_kmers(part.column("text").to_pylist(), window)
            if not len(rows):
                continue
            runs = run_digests(sequence_digests(found, window), rows[:, 2], rows[:, 3])
            may = shared.value.may_hold(runs)
            rows = rows[may]
            yield record_batch("run windows doc_id at", runs[may], rows[:, 3], part.column("doc_id").to_numpy()[rows[:, 0]], rows[:, 1].astype(np.int32))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts, ids, at = (batch.column(c).to_numpy() for c in ("windows", "doc_id", "at"))
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + at[row]
            hit = np.flatnonzero(np.frombuffer(b"".join(batch.column("holders").to_pylist()), np.int64) < ids[row])
            row, place = row[hit], place[hit]
            first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(place) != 1))[: len(row)])
            last = np.append(first[1:], len(row))[: len(first)] - 1
            yield record_batch("doc_id begin end", ids[row[first]], place[first].astype(np.int32), (place[last] + window).astype(np.int32))

    placed = docs.mapInArrow(places, "run long, windows long, doc_id long, at int")
    met = placed.join(holders, ["run", "windows"]).select("windows", "doc_id", "at", "holders")
    ranges = met.mapInArrow(cut, "doc_id long, begin int, end int")
    # Written, so that Spark knows their size when it joins them to the texts.
    return written(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges")), "passage-ranges")


def left_words(words: list[bytes], ranges: list[dict[str, int]]) -> list[bytes]:
    """The words outside the ranges."""
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, [r["begin"] for r in ranges], 1)
    np.add.at(gone, [r["end"] for r in ranges], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]


def with_ranges(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with what is to be removed from each in the column ``RANGES``."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_EACH
    compared = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    ranges = removed_ranges(compared, window, buckets).toDF("_removed_from", RANGES)
    return docs.join(ranges, docs["doc_id"] == ranges["_removed_from"], "left").drop(ranges["_removed_from"])


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (words joined by one space) of every row of ``docs``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, ranges in zip(part.column("text").to_pylist(), part.column(RANGES).to_pylist()):
                words = split_words(text)
                left = left_words(words, ranges) if ranges else words
                rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
            n, removed, kept = zip(*rows)
            yield record_batch("doc_id n_words n_removed kept", part.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()))

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return with_ranges(columns, window).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def cut_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """The rows and columns of ``docs`` with repeated passages cut out of ``text``.

    Texts without any stay as they are, white space included; of the others the
    kept words are joined by one space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [b" ".join(left_words(split_words(text), ranges)).decode() if ranges else text for text, ranges in zip(part.column("text").to_pylist(), part.column(RANGES).to_pylist())]
            place = part.schema.get_field_index("text")
            yield part.set_column(place, "text", pa.array(texts, pa.string())).drop_columns([RANGES])

    return with_ranges(docs, window).mapInArrow(cut, docs.schema)
