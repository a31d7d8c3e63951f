"""Word-piece token counts by a linear longest-match automaton.

The greedy word-piece rule cuts the longest known piece off the front of a
word, again and again.  A trie of the vocabulary gets a failure link for each
node: where reading goes on once the text read so far has given up its longest
pieces.  The number of pieces given up on the way is stored with the link, so
a word's token count is a sum over the links taken: each character is read
once, and no piece is built.

A word is a run of letters, digits and marks, or a single other character that
is no white space.  A word that the vocabulary cannot spell counts as one
token and is also counted in ``n_unknown``.  Null and empty texts have no
words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumage.llm.batches import record_batch, text_slices

CONTINUED = "##"
WORDS = re.compile(r"\w+|[^\w\s]")
# Words whose counts a worker remembers; emptied when full.
MAX_WORDS = 300_000


class LengthAutomaton:
    """Counts the greedy word pieces of a word in one pass over its characters."""

    def __init__(self, vocabulary: Iterable[str]):
        """``vocabulary`` marks pieces that continue a word with ``##``."""
        self.next: list[dict[str, int]] = [{}, {}]  # nodes 0 and 1: start of a word, and amid one
        whole = [False, False]
        for piece in vocabulary:
            amid = piece.startswith(CONTINUED) and len(piece) > len(CONTINUED)
            node = int(amid)
            for letter in piece[len(CONTINUED) :] if amid else piece:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][letter]
            if node > 1:
                whole[node] = True
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0, 1]
        while level:  # by depth: a link leads to a node less deep
            below = []
            for node in level:
                for letter, child in self.next[node].items():
                    below.append(child)
                    if whole[child]:
                        self.link[child], self.popped[child] = 1, 1
                        continue
                    at, count = self.link[node], self.popped[node]
                    while at >= 0 and letter not in self.next[at]:
                        at, count = self.link[at], count + self.popped[at]
                    if at >= 0:
                        self.link[child], self.popped[child] = self.next[at][letter], count
            level = below

    def count(self, word: str) -> int:
        """Number of pieces of ``word``, or 0 where the vocabulary cannot spell it."""
        node = total = 0
        for letter in word:
            while (child := self.next[node].get(letter)) is None:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 0
            node = child
        while node > 1:
            total += self.popped[node]
            node = self.link[node]
        return total if node == 1 else 0


def token_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LengthAutomaton(shared.value)
        known: dict[str, int] = {}
        for part in text_slices(batches):
            rows = []
            for text in pc.fill_null(part.column("text"), "").to_pylist():
                words = WORDS.findall(text)
                counts = list(map(known.get, words))
                if None in counts:
                    if len(known) > MAX_WORDS:
                        known.clear()
                    for i, word in enumerate(words):
                        if counts[i] is None:
                            counts[i] = known.get(word)
                            if counts[i] is None:
                                counts[i] = automaton.count(word)
                                if len(word) <= 64:
                                    known[word] = counts[i]
                unknown = counts.count(0)
                rows.append((len(words), sum(counts) + unknown, unknown))
            yield record_batch("doc_id n_words n_tokens n_unknown", part.column("doc_id"), *np.array(rows, np.int64).T)

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, n_words long, n_tokens long, n_unknown long")


def vocabulary_from_pieces(pieces: Iterable[str], space: str = "▁") -> list[str]:
    """A word-piece vocabulary from SentencePiece pieces: those after a space start words."""
    found = []
    for piece in pieces:
        bare = piece.removeprefix(space)
        if bare and space not in bare:
            found.append(bare if bare != piece else CONTINUED + bare)
            if len(bare) == 1 and bare == piece:
                found.append(bare)  # single characters can start a word too
    return list(dict.fromkeys(found))
