"""Cross-entropy difference between a target domain and the whole corpus.

Two bigram models, one of the target texts and one of all texts, share one
closed vocabulary and their smoothing.  A text's score is its mean loss per token
under the target model minus that under the background model: the lower, the
more the text is like the target.

A word that makes up ``WORD_SHARE`` of the corpus is one token.  Any other word
is spelled in tokens of two UTF-8 bytes, so no text holds anything unknown, and
rare words still count by what they are made of.  The vocabulary has at most
``PIECES + 1 / WORD_SHARE`` tokens, however large the corpus; the pairs of
tokens, counted exactly over all texts, grow with it and stay in a table on the
cluster.  Only pairs that make up ``PAIR_SHARE`` of the corpus, a bounded number,
are sent to every task; a text's other pairs meet their counts in a join, which
therefore has no hot keys.

Texts are cut into tokens once; the pairs are counted, and the texts scored, from
the tokens' numbers.

Null and empty texts have no tokens and score 0.  Repeated rows are scored each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from plumage.llm.batches import record_batch, text_slices
from plumage.llm.count_tables import corpus_counts, written

WORDS = re.compile(r"\w+|[^\w\s]")
WORD_SHARE = 1e-5
PAIR_SHARE = 2.5e-7
# Tokens of two bytes; they come before the words' numbers.
PIECES = 1 << 16
# Share of the pair counts in a probability; the rest is the token's own share.
PAIR_WEIGHT = 0.7
# Distinct words, and pairs, that a task adds up before they are shuffled.
MAX_COUNTED = 100_000
COUNTED_PAIRS = 8_000_000


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The two-byte tokens of all words, end to end, and how many each word has; an odd last byte is followed by a zero."""
    found = [word.encode() for word in words]
    padded = [word + b"\0" if len(word) % 2 else word for word in found]
    return np.frombuffer(b"".join(padded), ">u2").astype(np.int64), np.fromiter(map(len, padded), np.int64, len(padded)) // 2


@dataclass
class Vocabulary:
    """The common words' numbers, every token's count in both domains, and the size of both."""

    ids: dict[str, int]
    target: np.ndarray
    background: np.ndarray

    def __post_init__(self) -> None:
        # All tokens of the domain, one for each distinct token, and one for those that the corpus lacks.
        seen = np.count_nonzero(self.background) + 1
        self.target_size, self.background_size = (int(counts.sum()) + seen for counts in (self.target, self.background))

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Of all tokens laid end to end: the text and the token."""
        found = [WORDS.findall((text or "").lower()) for text in texts]
        text_of = np.repeat(np.arange(len(texts)), [len(words) for words in found])
        words = list(chain.from_iterable(found))
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(ids < 0)
        pieces, lengths = spell([words[i] for i in rare.tolist()])
        times = np.ones(len(ids), np.int64)
        times[rare] = lengths
        text_of, ids = np.repeat(text_of, times), np.repeat(ids, times)
        ids[ids < 0] = pieces
        return text_of, ids

    def pairs(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of texts packed by ``tokenised``, all tokens laid end to end: the text, the token, and the pair with the token before (-1 for a text's first)."""
        text_of = np.repeat(np.arange(len(tokens)), pc.binary_length(tokens).to_numpy(zero_copy_only=False) // 4)
        ids = np.frombuffer(b"".join(tokens.to_pylist()), np.int32).astype(np.int64)
        pairs = np.full(len(ids), -1)
        pairs[1:] = np.where(text_of[1:] == text_of[:-1], ids[:-1] * len(self.target) + ids[1:], -1)
        return text_of, ids, pairs

    def own_shares(self) -> list[np.ndarray]:
        """Each token's smoothed share of the target and of the background."""
        return [(self.target + 1.0) / self.target_size, (self.background + 1.0) / self.background_size]

    def gains(self, pairs: np.ndarray, in_target: np.ndarray, in_background: np.ndarray) -> list[np.ndarray]:
        """By how much these pairs' counts lower a token's loss, in both models."""
        before, token = np.divmod(pairs, len(self.target))
        found = []
        for seen, counts, own in zip((in_target, in_background), (self.target, self.background), self.own_shares()):
            paired = PAIR_WEIGHT * seen / np.maximum(1, counts[before])
            found.append(np.log1p(paired / ((1 - PAIR_WEIGHT) * own[token])).astype(np.float32))
        return found


@dataclass
class DomainModels:
    """Both models: the tokens, the gains of the pairs as a table, and those of the frequent pairs.

    ``texts`` are those that the models were fitted on, as ``tokenised`` gives them.
    """

    vocabulary: Vocabulary
    texts: DataFrame
    gains: DataFrame
    frequent: list[np.ndarray]


def find_vocabulary(texts: DataFrame, word_share: float) -> Vocabulary:
    """The words of ``text`` with at least ``word_share`` of all words, and the pieces of the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        target: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            found = record_batch("text n t", pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64()), pa.array([target[w] for w in counts], pa.int64()))
            counts.clear()
            target.clear()
            return found

        for part in text_slices(batches):
            for text, is_target in zip(part.column("text").to_pylist(), part.column("is_target").to_pylist()):
                words = WORDS.findall((text or "").lower())
                counts.update(words)
                if is_target:
                    target.update(words)
            if len(counts) > MAX_COUNTED:
                yield flush()
        yield flush()

    def add_pieces(part: pa.RecordBatch, counts: np.ndarray) -> None:
        pieces, lengths = spell(part.column("text").to_pylist())
        for row, column in zip(counts.reshape(2, PIECES), "tn"):
            np.add.at(row, pieces, np.repeat(part.column(column).to_numpy(), lengths))

    counted = written(texts.mapInArrow(count, "text string, n long, t long").groupBy("text").agg(F.sum("n").alias("n"), F.sum("t").alias("t")), "word-counts")
    common = F.col("n") >= word_share * (counted.agg(F.sum("n")).first()[0] or 0)
    rows = sorted(counted.where(common).collect())
    pieces = corpus_counts(counted.where(~common), 2 * PIECES, add_pieces).reshape(2, PIECES)
    target, background = (np.concatenate([own, np.array([r[c] for r in rows], np.int64)]) for own, c in zip(pieces, "tn"))
    return Vocabulary({r["text"]: i for i, r in enumerate(rows, PIECES)}, target, background)


def tokenised(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the numbers of the text's tokens, packed in ``tokens``, in place of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text_of, ids = shared.value.tokens(part.column("text").to_pylist())
            ends = np.cumsum(np.bincount(text_of, minlength=part.num_rows) * 4)
            packed = ids.astype(np.int32).tobytes()
            tokens = pa.array([packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary())
            yield part.drop_columns(["text"]).append_column("tokens", tokens)

    kept = docs.drop("text").schema
    return docs.select(*kept.names, "text").mapInArrow(pack, StructType([*kept, StructField("tokens", BinaryType())]))


def fit(texts: DataFrame, word_share: float = WORD_SHARE, pair_share: float = PAIR_SHARE) -> DomainModels:
    """Models of the rows of ``text`` with ``is_target`` and of all rows, which have a ``doc_id``.

    ``word_share`` sets which words are tokens of their own.  ``pair_share`` sets
    which pairs every task gets; it changes no score.
    """
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "is_target")
    vocabulary = find_vocabulary(texts.select("text", "is_target"), word_share)
    packed = written(tokenised(texts, vocabulary), "tokens")
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def summed(pairs: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(pairs), return_counts=True)
        return record_batch("pair n t", found >> 1, n, n * (found & 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for part in text_slices(batches, "tokens"):
            text_of, _, pairs = shared.value.pairs(part.column("tokens"))
            is_target = np.array([bool(x) for x in part.column("is_target").to_pylist()], np.int64)[text_of]
            waiting.append((pairs * 2 + is_target)[pairs >= 0])
            if sum(map(len, waiting)) > COUNTED_PAIRS:
                yield summed(waiting)
                waiting = []
        if waiting:
            yield summed(waiting)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n, t = (column.to_numpy() for column in batch.columns)
            yield record_batch("pair n target_gain background_gain", pairs, n, *shared.value.gains(pairs, t, n))

    counted = packed.select("tokens", "is_target").mapInArrow(count, "pair long, n long, t long").groupBy("pair").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    pairs = written(counted.mapInArrow(weigh, "pair long, n long, target_gain float, background_gain float"), "pair-gains")
    is_frequent = F.col("n") >= pair_share * float(vocabulary.background_size)
    frequent = pairs.where(is_frequent).drop("n").toArrow().sort_by("pair")
    return DomainModels(vocabulary, packed, pairs.where(~is_frequent).drop("n"), [c.to_numpy() for c in frequent.columns])


def score(docs: DataFrame, models: DomainModels) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for every row."""
    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return score_tokens(tokenised(columns, models.vocabulary), models)


def score_tokens(docs: DataFrame, models: DomainModels) -> DataFrame:
    """``score`` for texts that are ``tokenised``."""
    shared = docs.sparkSession.sparkContext.broadcast((models.vocabulary, models.frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (frequent, *gains) = shared.value
        own = [-np.log(share) for share in vocabulary.own_shares()]
        for part in text_slices(batches, "tokens"):
            rows, count = part.column("row").to_numpy(), part.num_rows
            text_of, ids, pairs = vocabulary.pairs(part.column("tokens"))
            place = np.searchsorted(frequent, pairs)
            place[place == len(frequent)] = 0
            hit = frequent[place] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            sums = []
            for loss, gain in zip(own, gains):
                losses = loss[ids] - np.where(pairs >= 0, np.log(1 - PAIR_WEIGHT), 0)
                losses[hit] -= gain[place[hit]]
                sums.append(np.bincount(text_of, losses, count))
            n_tokens = np.bincount(text_of, minlength=count)
            # One row for each text, under a key of its own below those of all pairs, and one for each pair still to be looked up.
            yield record_batch("pair row doc_id n_tokens target background", -1 - rows, rows, part.column("doc_id"), n_tokens, *sums)
            rest = (pairs >= 0) & ~hit
            wanted, nothing = pairs[rest], np.zeros(np.count_nonzero(rest))
            yield record_batch("pair row doc_id n_tokens target background", wanted, rows[text_of[rest]], pa.nulls(len(wanted), pa.int64()), nothing.astype(np.int64), nothing, nothing)

    numbered = docs.select("doc_id", "tokens", F.monotonically_increasing_id().alias("row"))
    found = numbered.mapInArrow(run, "pair long, row long, doc_id long, n_tokens long, target double, background double")

    def loss(model: str):
        gain = F.coalesce(F.col(f"{model}_gain").cast("double"), F.lit(0.0))
        return (F.sum(F.col(model) - gain) / F.greatest(F.sum("n_tokens"), F.lit(1))).alias(f"{model}_loss")

    sums = found.join(models.gains, "pair", "left").groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), loss("target"), loss("background"))
    return sums.select("doc_id", "n_tokens", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
