"""Language identification by sparse logistic regression on character n-grams.

Features are hashed character 1- to 3-grams of the lower-cased letters, words
set apart by one space, weighted by their share of the text's n-grams and by
inverse document frequency.  One weight vector per language is trained with
follow-the-regularised-leader, whose elastic-net penalty leaves most weights at
zero; a temperature fitted on rows kept aside makes the probabilities honest.

Texts that are null or hold no letter get the language ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumage.llm.batches import at_most_each, record_batch, text_slices

UNKNOWN = "und"
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
OTHER = re.compile(r"[\W\d_]+")


def grams(text: str | None) -> np.ndarray:
    """Hashed n-grams of the text's letters; none if it has no letter."""
    letters = OTHER.sub(" ", text or "").strip().lower()
    if not any(map(str.isalpha, letters)):
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = []
    for n in ORDERS:
        mixed = np.full(len(codes) - n + 1, n, np.uint64)
        for i in range(n):
            mixed = (mixed ^ codes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        found.append(mixed)
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and the share of each."""
    found, counts = np.unique(grams(text), return_counts=True)
    return found, counts / max(1, counts.sum())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` (n-gram x language) already hold the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def probabilities(self, text: str | None) -> np.ndarray | None:
        found = grams(text)
        if not len(found) or not self.languages:
            return None
        return softmax(np.bincount(found, minlength=BUCKETS) @ self.weights / len(found) / self.temperature)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights of a multinomial regression by FTRL-proximal with an elastic net."""
    lead = np.zeros((BUCKETS, classes))
    squares = np.zeros((BUCKETS, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        z, n = lead[at], squares[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate
            lead[at] += slope - step * w
            squares[at] += slope**2
    return weights(np.arange(BUCKETS))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, out of a fine grid, with the least loss on rows kept aside."""
    if not len(scores):
        return 1.0
    grid = np.geomspace(0.02, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit(labelled: DataFrame, rows_each: int = 1500) -> LanguageModel:
    """Fit on rows with ``text`` and ``lang``.

    At most ``rows_each`` rows of each language are used, picked by a hash of
    their text, so prefilter a large table to about as many.  Every fifth row
    only sets the temperature.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    chosen = sorted((r["lang"], r["text"]) for r in at_most_each(usable, "lang", rows_each, "text").toArrow().to_pylist())
    found = [(lang, x) for lang, x in ((lang, shares(text)) for lang, text in chosen) if len(x[0])]
    languages = sorted({lang for lang, _ in found})
    rows, labels = [x for _, x in found], [languages.index(lang) for lang, _ in found]
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 1.0)
    y = np.array(labels)
    seen = np.bincount(np.concatenate([at for at, _ in rows]), minlength=BUCKETS)
    rarity = np.log((1 + len(rows)) / (1 + seen)) + 1
    rows = [(at, x * rarity[at] * 10) for at, x in rows]
    aside = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader([r for r, out in zip(rows, aside) if not out], y[~aside], len(languages))
    scores = np.array([x @ weights[at] for (at, x), out in zip(rows, aside) if out]).reshape(-1, len(languages))
    return LanguageModel(languages, (weights * rarity[:, None] * 10).astype(np.float32), fit_temperature(scores, y[aside]))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for part in text_slices(batches):
            names, scores = [], []
            for text in part.column("text").to_pylist():
                p = shared.value.probabilities(text)
                names.append(UNKNOWN if p is None else languages[int(p.argmax())])
                scores.append(0.0 if p is None else float(p.max()))
            yield record_batch("doc_id lang_pred score", part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()))

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double")
