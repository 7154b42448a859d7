"""Shared parts of the text classifiers: labelled samples, passages and the optimiser."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a classifier learns from, at most.
SAMPLE_PER_CLASS = 1000


def held_out(doc_id: Column) -> Column:
    """Documents that classifiers never learn from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each class that are not held out.

    The sample is spread evenly over the ids. Documents with several labels or
    rows appear as often as they have them; null labels are left out.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).filter(~held_out(F.col("labelled_id")))
    parts = [known.filter(F.col("label") == k).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class) for k in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    rows = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("text", "label").toArrow()
    return rows["text"].combine_chunks().cast(pa.string()), np.asarray(rows["label"], np.float64)


def separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a blank around every text, so that all words have a byte before and after them."""
    return np.insert(data, offsets, 0x20), offsets + np.arange(1, len(offsets) + 1)


def passage_starts(starts: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word number and text number of each passage of ``words`` neighbouring words; the last of a text may be shorter."""
    bounds = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, np.int64)
    place = np.arange(len(starts)) - np.repeat(bounds, np.diff(np.append(bounds, len(starts))))
    first = np.flatnonzero(place % words == 0)
    return first, text[first]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class Adam:
    """Adam steps on a dict of numpy arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.step), self.square[k] / (1 - 0.999 ** self.step)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
