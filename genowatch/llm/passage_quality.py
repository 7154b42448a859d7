"""Score texts for quality by attention over their passages.

Only whole texts have labels. Every passage is encoded from its make-up
(letters, case, digits, punctuation, symbols, repeated words), gated attention
learns which passages decide the label, and the weighted sum of the encoded
passages is classified. All parts are trained together.

Null texts and texts without words have no passages and get the model's base score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.llm.text_arrays import SPACE_SEPARATED, byte_class, span_hasher, text_slices, word_spans
from genowatch.llm.training import Adam, held_out, labelled_sample, passage_starts, separated, sigmoid
from genowatch.session import read_table

PASSAGE_WORDS = 24
_HIDDEN = 16
_EPOCHS = 150
_BATCH = 256
#: Byte classes whose share of a passage describes it.
_CLASSES = (byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A)), byte_class((0x30, 0x39)), byte_class((0x0A, 0x0A)), byte_class((0x80, 0xFF)),
            byte_class((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B)), byte_class((0x21, 0x21), (0x3F, 0x3F)), byte_class((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5E, 0x60), (0x7B, 0x7E)))
_FEATURES = len(_CLASSES) + 4


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of the texts, and its text number."""
    data, offsets = separated(data, offsets)
    starts, ends, text = word_spans(data, offsets, SPACE_SEPARATED)
    first, owner = passage_starts(starts, text, PASSAGE_WORDS)
    if not len(first):
        return np.zeros((0, _FEATURES)), owner
    last = np.append(first[1:], len(starts))
    size = last - first
    low, high = starts[first], ends[last - 1]
    columns = []
    for member in _CLASSES:
        count = np.concatenate(([0], np.cumsum(member[data])))
        columns.append((count[high] - count[low]) / (high - low))
    words = span_hasher(data)(starts, ends)
    for back in (1, 2):
        same = np.zeros(len(words))
        same[back:] = (words[back:] == words[:-back]) & (text[back:] == text[:-back])
        columns.append(np.add.reduceat(same, first) / size)
    columns += [np.log((high - low) / size), 1 / size]
    return np.stack(columns, 1), owner


class QualityModel:
    """Gated attention over encoded passages, and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (_FEATURES, _HIDDEN), "encode_bias": (_HIDDEN,), "attend": (_HIDDEN, _HIDDEN), "gate": (_HIDDEN, _HIDDEN), "weigh": (_HIDDEN,), "out": (_HIDDEN,), "out_bias": (1,)}
        self.weights = {k: rng.normal(0, 0.3, shape) if "bias" not in k else np.zeros(shape) for k, shape in shapes.items()}
        self.centre, self.scale = np.zeros(_FEATURES), np.ones(_FEATURES)

    def _forward(self, features: np.ndarray, bounds: np.ndarray) -> tuple:
        """``bounds``: the first row of each text, all of which have rows."""
        w = self.weights
        size = np.diff(np.append(bounds, len(features)))
        encoded = np.tanh(features @ w["encode"] + w["encode_bias"])
        attend, gate = np.tanh(encoded @ w["attend"]), sigmoid(encoded @ w["gate"])
        logits = (attend * gate) @ w["weigh"]
        odds = np.exp(logits - np.repeat(np.maximum.reduceat(logits, bounds), size))
        share = odds / np.repeat(np.add.reduceat(odds, bounds), size)
        pooled = np.add.reduceat(share[:, None] * encoded, bounds)
        return encoded, attend, gate, share, pooled, sigmoid(pooled @ w["out"] + w["out_bias"]), size

    def _gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        encoded, attend, gate, share, pooled, score, size = self._forward(features, bounds)
        error = (score - labels) * weight / len(labels)
        towards = np.repeat(error[:, None] * w["out"], size, 0)
        pull = (encoded * towards).sum(1)
        d_logit = share * (pull - np.repeat(np.add.reduceat(share * pull, bounds), size))
        d_attend = d_logit[:, None] * w["weigh"] * gate * (1 - attend ** 2)
        d_gate = d_logit[:, None] * w["weigh"] * attend * gate * (1 - gate)
        d_encoded = (share[:, None] * towards + d_attend @ w["attend"].T + d_gate @ w["gate"].T) * (1 - encoded ** 2)
        return {"encode": features.T @ d_encoded, "encode_bias": d_encoded.sum(0), "attend": encoded.T @ d_attend, "gate": encoded.T @ d_gate,
                "weigh": (attend * gate).T @ d_logit, "out": pooled.T @ error, "out_bias": np.array([error.sum()])}

    def fit(self, texts: pa.Array, labels: np.ndarray) -> QualityModel:
        parts = [(f, owner + rows.start) for rows, data, offsets in text_slices(texts) for f, owner in [passage_features(data, offsets)]]
        features = np.concatenate([np.zeros((0, _FEATURES)), *[f for f, _ in parts]])
        if not len(features):
            return self
        owner = np.concatenate([o for _, o in parts])
        self.centre, self.scale = features.mean(0), features.std(0) + 1e-3
        features = (features - self.centre) / self.scale
        texts_used, first = np.unique(owner, return_index=True)
        size, labels = np.diff(np.append(first, len(owner))), labels[texts_used]
        positive = np.clip(labels.mean(), 0.01, 0.99)
        weight = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
        optimiser, rng = Adam(self.weights, 0.01), np.random.default_rng(5)
        for _ in range(_EPOCHS):
            order = rng.permutation(len(first))
            for k in range(0, len(order), _BATCH):
                rows = order[k:k + _BATCH]
                count = size[rows]
                bounds = np.cumsum(count) - count
                at = np.arange(count.sum()) - np.repeat(bounds - first[rows], count)
                optimiser.update(self._gradients(features[at], bounds, labels[rows], weight[rows]))
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        scores = np.full(len(texts), float(sigmoid(self.weights["out_bias"])[0]))
        for rows, data, offsets in text_slices(texts):
            features, owner = passage_features(data, offsets)
            if len(features):
                found, first = np.unique(owner, return_index=True)
                scores[found + rows.start] = self._forward((features - self.centre) / self.scale, first)[5]
        return scores


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely ``text`` is of good quality, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on a bounded sample of labelled documents that are not held out."""
    return QualityModel().fit(*labelled_sample(documents, labels, "quality"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = read_table(spark, folder, "documents")
    model = train_quality(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
