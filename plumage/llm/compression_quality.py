"""Text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled texts, one for each class.
A text like the good ones gets shorter with the good dictionary, and the other
way round.  The difference of the two compressed sizes per byte of text is
turned into a probability by a logistic curve fitted to labelled texts that the
dictionaries have not seen.

Long texts are compressed in pieces of ``PIECE_BYTES``, all of them, so that a
dictionary counts as much at the end of a text as at its start.  Null and empty
texts have a difference of zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.batches import at_most_each, record_batch, text_slices

PIECE_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


@dataclass
class QualityModel:
    """Dictionaries of both classes and the curve from difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        plain = {"write_content_size": False, "write_dict_id": False, "write_checksum": False}
        parameters = zstandard.ZstdCompressionParameters.from_level(LEVEL, **plain)
        found = []
        for content in (self.good, self.bad):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(compression_params=parameters)
            found.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
        return found


def difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """(size with the bad dictionary - size with the good one) / size of the text."""
    raw = text.encode()
    pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
    with_good = sum(len(good.compress(p)) for p in pieces)
    with_bad = sum(len(bad.compress(p)) for p in pieces)
    return (with_bad - with_good) / max(1, len(raw))


def probability(x: np.ndarray, slope: float, offset: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (x, y), by Newton steps.

    Both classes weigh the same, so that 0.5 lies halfway between them; a small
    penalty on the slope keeps it finite where the classes do not overlap.
    """
    scale = max(float(np.std(x)), 1e-9)
    points = np.stack([x / scale, np.ones(len(x))], 1)
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    beta = np.zeros(2)
    for _ in range(50):
        p = probability(points @ beta, 1, 0)
        slope = points.T @ (weight * (p - y)) + np.array([0.1, 1e-6]) * beta
        bend = (points * (weight * p * (1 - p))[:, None]).T @ points + np.diag([0.1, 1e-6])
        step = np.linalg.solve(bend, slope)
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def dictionary_of(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary trained on the pieces of the texts, or their text where that is too little."""
    pieces = [raw[i : i + PIECE_BYTES] for raw in (t.encode() for t in texts) for i in range(0, len(raw), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:size].ljust(8, b"\n")


def fit(labelled: DataFrame, max_rows: int = 3000) -> QualityModel:
    """Fit on rows with ``text`` and ``label`` (1 good, 0 bad).

    At most ``max_rows`` rows of each class are used, picked by a hash of their
    text, so prefilter a large table to about as many; every second one trains the dictionaries, the others the curve.
    Without rows of both classes the model calls every text good.
    """
    rows = labelled.where("text IS NOT NULL AND label IN (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    chosen = at_most_each(rows, "label", max_rows, "text").toArrow().to_pylist()
    sample = {label: sorted(r["text"] for r in chosen if r["label"] == label) for label in (0, 1)}
    if min(map(len, sample.values())) < 2:
        return QualityModel(b"\n" * 8, b"\n" * 8, 0.0, 1.0)
    model = QualityModel(dictionary_of(sample[1][::2]), dictionary_of(sample[0][::2]), 0.0, 0.0)
    pair = model.compressors()
    x = np.array([difference(t, *pair) for label in (0, 1) for t in sample[label][1::2]])
    y = np.array([label for label in (0, 1) for _ in sample[label][1::2]])
    model.slope, model.offset = fit_curve(x, y)
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``difference`` and ``score`` (0 bad to 1 good) for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value.compressors()
        for part in text_slices(batches):
            x = np.array([difference(t or "", *pair) for t in part.column("text").to_pylist()])
            yield record_batch("doc_id difference score", part.column("doc_id"), x, probability(x, shared.value.slope, shared.value.offset))

    columns = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, difference double, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose score is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value.compressors()
        for part in text_slices(batches):
            x = np.array([difference(t or "", *pair) for t in part.column("text").to_pylist()])
            yield part.filter(pa.array(probability(x, shared.value.slope, shared.value.offset) >= least))

    return docs.mapInArrow(run, docs.schema)
