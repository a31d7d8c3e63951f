"""Find training documents that hold benchmark items.

The benchmark items form a BM25 inverted index; every passage of every document
is a query.  Scores are shares of what an item scores against itself, so one
threshold serves short and long items, and block-max WAND retrieves all items
above it: blocks of items whose best scores for the passage's words do not add
up to the threshold are skipped, and so are items within the other blocks.  An item that is found
counts only if both its question and its answer overlap with the passage.

An item's answer is its last sentence, or the last quarter of its words where
it has only one; the question is what comes before.  Passages are windows of
words that overlap by half and are at least twice as long as the longest item,
so no item falls between two.

Null and empty documents hold nothing; items without a word are never found.
An item without an id is searched for like any other and reported with a null id.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.batches import record_batch, text_slices
from plumage.sources.workspace import new_folder

WORDS = re.compile(r"\w+")
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BLOCK = 4
GRAM = 3


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer."""
    parts = [w for s in re.split(r"(?<=[.?!])\s+|\n+", text.lower()) if (w := WORDS.findall(s))]
    if len(parts) > 1:
        return [w for part in parts[:-1] for w in part], parts[-1]
    words = parts[0] if parts else []
    cut = len(words) - max(1, len(words) // 4) if len(words) > 1 else 0
    return words[:cut], words[cut:]


def grams(words: list[str]) -> set[tuple[str, ...]]:
    n = min(GRAM, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


@dataclass
class BenchmarkCounts:
    """Of a whole benchmark: its items with a word, their words in all, the longest item's, and how many items hold each word."""

    items: int
    words: int
    longest: int
    holders: dict[str, int]


class ItemIndex:
    """Postings of the items' words, in blocks that know their largest score.

    An index of a part of a benchmark weighs words by the counts of the whole.
    """

    def __init__(self, ids: list[int | None], texts: list[str], whole_benchmark: BenchmarkCounts | None = None):
        parts = [(i, *split_item(t)) for i, t in sorted(zip(ids, texts), key=lambda item: (item[0] is None, item[0] or 0, item[1]))]
        parts = [p for p in parts if p[1] or p[2]]
        self.ids = [p[0] for p in parts]
        self.parts = [(p[1], p[2]) for p in parts]
        counts = [Counter(question + answer) for question, answer in self.parts]
        lengths = [sum(c.values()) for c in counts]
        known = whole_benchmark or BenchmarkCounts(len(parts), sum(lengths), max(lengths, default=0), Counter(word for c in counts for word in c))
        self.longest, rows = known.longest, known.holders
        usual = known.words / max(1, known.items)
        # Per word and block of neighbouring items: the scores in it, by item.
        blocks: dict[str, dict[int, list[tuple[int, float]]]] = defaultdict(lambda: defaultdict(list))
        for item, (c, length) in enumerate(zip(counts, lengths)):
            damp = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / usual)
            scores = {w: np.log1p((known.items - rows[w] + 0.5) / (rows[w] + 0.5)) * n * (SATURATION + 1) / (n + damp) for w, n in c.items()}
            whole = sum(scores.values())
            for word, value in scores.items():
                blocks[word][item // BLOCK].append((item, value / whole))
        self.terms = {word: i for i, word in enumerate(blocks)}
        self.postings = [dict(found) for found in blocks.values()]
        self.first = np.cumsum([0] + [len(found) for found in self.postings])
        self.block = np.array([b for found in self.postings for b in found], np.int64)
        self.most = np.array([max(s for _, s in held) for found in self.postings for held in found.values()])

    def retrieve(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All items that share at least ``threshold`` of their own score with the terms.

        Only blocks whose largest scores reach the threshold together are read.
        """
        if not len(terms):
            return []
        counts = self.first[terms + 1] - self.first[terms]
        places = np.repeat(self.first[terms] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        bounds = np.bincount(self.block[places], self.most[places])
        return [hit for block in np.flatnonzero(bounds >= threshold) for hit in self.scan(int(block), terms, threshold)]

    def scan(self, block: int, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """WAND over one block: step to the first item that the lists up to it can lift to the threshold."""
        lists = [held for t in terms.tolist() if (held := self.postings[t].get(block))]
        bounds = [max(s for _, s in held) for held in lists]
        cursors = [[held[0][0], 0, k] for k, held in enumerate(lists)]  # item, place, list
        found = []
        while cursors:
            cursors.sort()
            reach, pivot = 0.0, None
            for item, _, k in cursors:
                reach += bounds[k]
                if reach >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            target = pivot
            if cursors[0][0] == pivot:
                score = sum(lists[k][place][1] for item, place, k in cursors if item == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            for cursor in cursors:
                held = lists[cursor[2]]
                while cursor[0] < target:
                    cursor[1] += 1
                    cursor[0] = held[cursor[1]][0] if cursor[1] < len(held) else len(self.ids)
            cursors = [c for c in cursors if c[0] < len(self.ids)]
        return found

    def search(self, text: str | None, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items held by a text: their best score, question overlap and answer overlap."""
        words = WORDS.findall((text or "").lower())
        terms = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        step = max(64, self.longest)
        starts = np.arange(0, max(1, len(words) - step), step)
        ends = np.minimum(starts + 2 * step, len(words))
        found: dict[int, tuple[float, float, float]] = {}
        for start, end in zip(starts, ends):
            own = np.unique(terms[start:end])
            hits = self.retrieve(own[own >= 0], threshold)
            held = grams(words[start:end]) if hits else set()
            for item, score in hits:
                shares = []
                for part in self.parts[item]:
                    wanted = grams(part)
                    if len(part) < GRAM:
                        held_words = set(words[start:end])
                        shares.append(float(held_words.issuperset(part)))
                    else:
                        shares.append(len(wanted & held) / len(wanted))
                if min(shares) >= overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def count_words(items: DataFrame) -> DataFrame:
    """How many items hold each ``word``, and in which values of ``part``; the row of the null word sums up the items."""

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = []
            for text, part in zip(rows.column("text").to_pylist(), rows.column("part").to_pylist()):
                if words := WORDS.findall(text.lower()):
                    found += [(None, None, len(words)), *((word, part, None) for word in set(words))]
            if found:
                word, part, length = zip(*found)
                yield record_batch("word part length", pa.array(word, pa.string()), pa.array(part, pa.int64()), pa.array(length, pa.int64()))

    path = new_folder(items.sparkSession, "item-words")
    held = items.mapInArrow(words_of, "word string, part long, length long").groupBy("word")
    held.agg(F.count("*").alias("items"), F.collect_set("part").alias("parts"), F.sum("length").alias("words"), F.max("length").alias("longest")).write.parquet(path)
    return items.sparkSession.read.parquet(path)


def indexes_of(items: DataFrame, index_items: int) -> list[Broadcast[ItemIndex]]:
    """Indexes of about ``index_items`` items each, sent to the executors."""
    usable = items.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    count = max(1, -(-usable.count() // index_items))
    usable = usable.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(count)))
    counted = count_words(usable) if count > 1 else None
    total = counted.where("word IS NULL").first() if count > 1 else None
    found = []
    for k in range(count):
        part, known = usable.where(F.col("part") == k).toArrow(), None
        if total:
            holders = counted.where(F.array_contains("parts", F.lit(k).cast("long"))).select("word", "items").toArrow()
            known = BenchmarkCounts(total["items"], total["words"], total["longest"], dict(zip(*(c.to_pylist() for c in holders.columns))))
        found.append(items.sparkSession.sparkContext.broadcast(ItemIndex(part.column("item_id").to_pylist(), part.column("text").to_pylist(), known)))
    return found


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6, index_items: int = 20_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of all finds.

    ``items`` has ``item_id`` and ``text``.  An index holds about
    ``index_items`` items; a larger benchmark is searched with several,
    which changes no score.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))

    def found_with(shared: Broadcast[ItemIndex]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for rows in text_slices(batches):
                hits = [(doc, index.ids[item], *values) for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()) for item, values in sorted(index.search(text, threshold, overlap).items())]
                if hits:
                    doc, item, *values = zip(*hits)
                    yield record_batch("doc_id item_id score question_overlap answer_overlap", pa.array(doc, pa.int64()), pa.array(item, pa.int64()), *(pa.array(v, pa.float64()) for v in values))

        return columns.mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(found_with, indexes_of(items, index_items)))


def without_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6, index_items: int = 20_000) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold none of the items."""

    def clean_of(rows: DataFrame, shared: Broadcast[ItemIndex]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                yield part.filter(pa.array([not shared.value.search(text, threshold, overlap) for text in part.column("text").to_pylist()]))

        return rows.mapInArrow(run, rows.schema)

    return reduce(clean_of, indexes_of(items, index_items), docs)
