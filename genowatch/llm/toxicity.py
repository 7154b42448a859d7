"""Score texts for toxicity from bags of character n-grams.

Every n-gram of a word has an embedding; a passage is the average of its
n-grams' embeddings, classified by a linear softmax, and both are trained
together. Misspelt and inflected words share most n-grams with known ones.
A text is as toxic as its worst passage: training starts with the label of the
text for all its passages and then tells the worst passages of toxic texts from
the worst and from other passages of clean ones.
N-grams that are rare among the training texts count for nothing.

Null texts and texts without words get the score of a passage without n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.llm.text_arrays import ALPHANUMERIC, LOWER, text_slices, word_spans
from genowatch.llm.training import Adam, held_out, labelled_sample, passage_starts, separated
from genowatch.session import read_table

TOXIC_SCORE = 0.7
PASSAGE_WORDS = 8
GRAMS = (4, 5)
#: Training texts that must have an n-gram: this many, and one for each so many toxic texts.
LEAST_TEXTS, LEAST_SHARE = 3, 100
_BUCKET_BITS = 17
_DIMENSIONS = 8
_ROUNDS = 5
_STEPS = 50
_BATCH = 6144
_DECAY = 1e-6


def _gram_buckets(data: np.ndarray, inside: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and buckets of all n-grams of one size; they may start before and end after their word."""
    count = len(data) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.concatenate(([0], np.cumsum(~inside)))
    at = np.flatnonzero(gaps[size - 1:size - 1 + count] == gaps[1:1 + count])
    packed = np.full(len(at), size, np.uint64)
    for k in range(size):
        packed = packed << np.uint64(8) | data[at + k]
    return at, (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The n-grams of a slice of texts, and each passage's first byte and text number."""
    data, offsets = separated(data, offsets)
    starts, _, text = word_spans(data, offsets, ALPHANUMERIC)
    first, owner = passage_starts(starts, text, PASSAGE_WORDS)
    inside = ALPHANUMERIC[data]
    data = np.where(inside, LOWER[data], np.uint8(0x20)).astype(np.uint64)
    return [_gram_buckets(data, inside, size) for size in GRAMS], starts[first] - 1, owner


class ToxicityModel:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {"grams": np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
                        "classes": rng.normal(0, 1, (_DIMENSIONS, 2)).astype(np.float32), "bias": np.zeros(2, np.float32)}

    def fit(self, texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
        """Learn from labelled texts; without any n-gram in them the model stays as it is and finds nothing toxic."""
        grams, sizes, owners, texts_with = [], [], [], np.zeros(1 << _BUCKET_BITS, np.int64)
        for rows, data, offsets in text_slices(texts):
            parts, first, owner = _passages(data, offsets)
            at = np.concatenate([a for a, _ in parts])
            passage = np.searchsorted(first, at, "right") - 1
            order = np.argsort(passage, kind="stable")
            grams.append(np.concatenate([b for _, b in parts])[order].astype(np.int32))
            texts_with += np.bincount(np.unique(grams[-1].astype(np.int64) << 32 | owner[passage[order]]) >> 32, minlength=len(texts_with))
            sizes.append(np.bincount(passage, minlength=len(first)))
            owners.append(owner + rows.start)
        if not sum(map(len, grams)):
            return self
        gram, size, owner = np.concatenate(grams), np.concatenate(sizes), np.concatenate(owners)
        bounds = np.concatenate(([0], np.cumsum(size)))
        self.common = (texts_with >= max(LEAST_TEXTS, labels.sum() / LEAST_SHARE)).astype(np.float32)[:, None]
        toxic = labels[owner] == 1
        pools = [np.flatnonzero(toxic & (size > 0)), np.flatnonzero(~toxic & (size > 0))]
        optimiser, rng = Adam(self.weights, 0.03), np.random.default_rng(11)
        for _ in range(_ROUNDS):
            for _ in range(_STEPS):
                rows = np.concatenate([rng.choice(pool, _BATCH // len(pools)) for pool in pools if len(pool)])
                self._step(optimiser, gram, bounds, np.sort(rows), toxic)
            score = self._passage_scores(gram, bounds)
            worst = np.zeros(len(labels))
            np.maximum.at(worst, owner, score)
            worst_passage = (score >= worst[owner]) & (size > 0)
            pools = [np.flatnonzero(toxic & worst_passage), np.flatnonzero(~toxic & worst_passage), np.flatnonzero(~toxic & (size > 0))]
        return self

    def _step(self, optimiser: Adam, gram: np.ndarray, bounds: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> None:
        count = bounds[rows + 1] - bounds[rows]
        row = np.repeat(np.arange(len(rows)), count)
        gram = gram[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - bounds[rows], count)]
        mean = np.add.reduceat(self.weights["grams"][gram], np.cumsum(count) - count) / count[:, None]
        error = self._softmax(mean)
        error[np.arange(len(rows)), toxic[rows].astype(int)] -= 1
        error /= len(rows)
        back = error @ self.weights["classes"].T / count[:, None]
        grams = np.stack([np.bincount(gram, back[row, d], 1 << _BUCKET_BITS) for d in range(_DIMENSIONS)], 1).astype(np.float32)
        optimiser.update({"grams": (grams + _DECAY * self.weights["grams"]) * self.common, "classes": (mean.T @ error).astype(np.float32), "bias": error.sum(0).astype(np.float32)})

    def _softmax(self, mean: np.ndarray) -> np.ndarray:
        logits = mean @ self.weights["classes"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def folded(self) -> tuple[np.ndarray, float]:
        """With two classes, each n-gram adds one number to the log odds of its passage."""
        difference = self.weights["classes"][:, 1] - self.weights["classes"][:, 0]
        return self.weights["grams"] @ difference, float(self.weights["bias"][1] - self.weights["bias"][0])

    def _passage_scores(self, gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        parts, bias = self.folded()
        scores = []
        for k in range(0, len(bounds) - 1, _BATCH):
            cuts = bounds[k:k + _BATCH + 1]
            total = np.concatenate(([0], np.cumsum(parts[gram[cuts[0]:cuts[-1]]], dtype=np.float64)))
            scores.append(np.diff(total[cuts - cuts[0]]) / np.maximum(1, np.diff(cuts)))
        return 1 / (1 + np.exp(-bias - np.concatenate(scores)))


def _text_scores(texts: pa.Array, parts: np.ndarray, bias: float) -> np.ndarray:
    scores = np.full(len(texts), -np.inf)
    for rows, data, offsets in text_slices(texts):
        grams, first, owner = _passages(data, offsets)
        total, count = np.zeros(len(first)), np.zeros(len(first))
        for at, bucket in grams:
            cuts = np.append(np.searchsorted(at, first), len(at))
            total += np.diff(np.concatenate(([0], np.cumsum(parts[bucket], dtype=np.float64)))[cuts])
            count += np.diff(cuts)
        np.maximum.at(scores, owner + rows.start, total / np.maximum(1, count))
    return 1 / (1 + np.exp(-bias - np.where(np.isinf(scores), 0, scores)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely ``text`` is toxic, from 0 to 1."""
    parts, bias = model.folded()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_text_scores(texts, parts, bias))

    return score(text)


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents that are not held out."""
    return ToxicityModel().fit(*labelled_sample(documents, labels, "toxic"))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = read_table(spark, folder, "documents")
    model = train_toxicity(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
