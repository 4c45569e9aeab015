"""Quality scores from compression.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad. A text like the good ones is compressed better with
the first. The difference between its two compressed sizes, normalised by its
length, becomes a probability by logistic calibration, which also knows how
well the text compresses at all and how long it is.

Only the text is an input of a score. The model is fitted on a bounded sample
of labelled rows (``SAMPLE_ROWS`` of each class, none longer than
``SAMPLE_CHARS``) and is the same for the same rows in any order. Every text is
scored whole. NULL text counts as empty. With labels of fewer than two
classes, every score is the share of good ones, or 0.5 without any.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows of each class that the model is fitted on, those with the smallest hashes of their ids.
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 50_000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: Parts of the sample; each is measured with dictionaries built from the others, for calibration.
FOLDS = 3


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on the texts, or their own ends where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


@dataclass
class Compressors:
    """Compresses texts with the dictionary of each class and without one."""

    good: bytes
    bad: bytes

    def __reduce__(self):
        """Only the dictionaries travel; each task builds its own compressors."""
        return Compressors, (self.good, self.bad)

    @cached_property
    def _each(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            held = zstandard.ZstdCompressionDict(content)
            held.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False))
        return [*made, zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)]

    def measures(self, text: bytes) -> tuple[float, ...]:
        """The normalised size difference, the sizes with the good dictionary and with none, and the length's logarithm."""
        good, bad, plain = (len(c.compress(text)) for c in self._each)
        size = max(1, len(text))
        return (bad - good) / size, good / size, plain / size, math.log(size)


@dataclass
class QualityModel:
    """Dictionaries and the calibration's weights; small enough to travel with each task."""

    compressors: Compressors | None
    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good."""
        if self.compressors is None:
            return np.full(len(texts), self.weights[0])
        measured = np.array([self.compressors.measures(t.encode("utf-8", "replace")) for t in texts]).reshape(len(texts), -1)
        return _logistic(_inputs(measured, self.centre, self.spread) @ self.weights)


def _inputs(measured: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised measures within six deviations, and a constant."""
    return np.c_[np.ones(len(measured)), np.clip((measured - centre) / spread, -6, 6)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], good: list[bool], class_sizes: dict[bool, int]) -> QualityModel:
    """Build the dictionaries and calibrate them; ``class_sizes`` are the classes' sizes before sampling."""
    labels = np.array(good, dtype=bool)
    if len(set(good)) < 2 or min(labels.sum(), (~labels).sum()) < FOLDS:
        total = sum(class_sizes.values())
        share = class_sizes.get(True, 0) / total if total else 0.5
        return QualityModel(None, np.array([share]), np.zeros(1), np.ones(1))
    encoded = [t.encode("utf-8", "replace") for t in texts]
    fold = np.zeros(len(labels), dtype=int)
    for kind in (True, False):
        fold[labels == kind] = np.arange((labels == kind).sum()) % FOLDS

    def built(rows: np.ndarray) -> Compressors:
        of = lambda kind: _dictionary([encoded[n] for n in np.flatnonzero(rows & (labels == kind))])
        return Compressors(of(True), of(False))

    measured = np.zeros((len(labels), 4))
    for part in range(FOLDS):
        others = built(fold != part)
        for n in np.flatnonzero(fold == part):
            measured[n] = others.measures(encoded[n])
    centre, spread = measured.mean(0), measured.std(0) + 1e-9
    inputs = _inputs(measured, centre, spread)
    # Rows stand for as many as their class was sampled from.
    share = np.where(labels, class_sizes[True] / labels.sum(), class_sizes[False] / (~labels).sum())
    share = share / share.mean()
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = _logistic(inputs @ weights)
        slope = (inputs * (share * chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(len(weights))
        step = np.linalg.solve(slope, inputs.T @ (share * (labels - chance)) - 0.01 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(built(np.ones(len(labels), dtype=bool)), weights, centre, spread)


def fit_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on rows of ``labels(doc_id, quality)`` joined to their texts.

    The sample's ids are chosen first, at most ``2 * sample_rows``, so the
    documents are read once and not shuffled.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    sizes = {bool(r["quality"]): r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for q in (0, 1)]
    text = F.col(f"`{text_col}`").alias("text")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text).where(F.length("text").between(1, SAMPLE_CHARS))
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], [r["quality"] == 1 for r in rows], sizes)


def score(text: Column, model: QualityModel) -> Column:
    """The model's probability for each text, a double from 0 to 1."""
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.score([t.as_py() or "" for t in batch]), pa.float64())

    return F.arrow_udf(scored, "double")(text)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from learning: a third of them, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``, learned only from labels of rows not held out."""
    model = fit_labelled(docs, labels.where(~is_held_out(F.col("doc_id"))), id_col, text_col)
    scored = docs.select(F.col(f"`{id_col}`").alias("doc_id"), score(F.col(f"`{text_col}`"), model).alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
