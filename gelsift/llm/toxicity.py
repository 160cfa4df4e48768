"""Toxicity scores from a linear model over averaged subword embeddings.

A text is the bag of the character n-grams of its words, and its vector is the mean of theirs.
The n-gram vectors and a softmax over the mean are trained together. A misspelt insult that no
label has shown still shares most n-grams with the known spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsift.llm.labelled import held_out, training_sample
from gelsift.sources.tables import read_table

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4, 5)
DIMENSIONS = 4
#: Most labelled documents that the model is trained on.
TRAINING_ROWS = 4000
EPOCHS = 100
LEARNING_RATE = 3.0
#: Standard deviations by which an n-gram's use must differ between the labels.
TELLING = 4.0

#: ASCII characters that stand between words; others, and all beyond ASCII, are part of words.
_BETWEEN = np.array([not chr(c).isalnum() for c in range(128)] + [False])


def gram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all character n-grams inside words; a space marks where a word starts or ends."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    between = _BETWEEN[np.minimum(codes, 128)]
    codes = np.where(between, np.uint32(32), codes)
    hashed, inside, found = codes, ~between, []
    whole = np.ones(len(codes), bool)
    for n in range(2, max(GRAMS) + 1):
        hashed = hashed[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        whole = whole[:-1] & inside[n - 2 : -1] if n > 2 else whole[:-1]
        if n in GRAMS:
            found.append(hashed[whole] * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """Log-odds that each n-gram bucket adds, and those of a text without words."""

    grams: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely a whole text is toxic, from 0 to 1."""
        buckets = gram_buckets(text)
        odds = self.bias + (float(self.grams[buckets].mean()) if len(buckets) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def _telling(row: np.ndarray, col: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Buckets that occur in clearly more texts of one label than of the other, by a z-test."""
    ones, n = labels.sum(), len(labels)
    texts = np.bincount(col, minlength=BUCKETS)
    toxic = np.bincount(col, labels[row], BUCKETS)
    share = texts / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / ones + 1 / (n - ones)))
    return np.abs(toxic / ones - (texts - toxic) / (n - ones)) > TELLING * spread


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax by gradient descent with momentum.

    Only n-grams whose use differs between the labels get a vector; the rest would only let the
    model learn single texts by heart. Without both labels, every text scores the share of ones.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    prior = float(np.log(share / (1 - share)))
    odds = np.zeros(BUCKETS)
    row, col, value = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0)]
    for i, text in enumerate(texts):
        buckets, counts = np.unique(gram_buckets(text), return_counts=True)
        row.append(np.full(len(buckets), i))
        col.append(buckets)
        value.append(counts / max(counts.sum(), 1))
    row, col, value = map(np.concatenate, (row, col, value))
    if not 0 < labels.sum() < len(labels) or not (telling := _telling(row, col, labels)).any():
        return ToxicityModel(odds, prior)
    kept = telling[col]
    row, value, n = row[kept], value[kept], len(texts)
    used, col = np.unique(col[kept], return_inverse=True)
    # Frequent n-grams have larger means; scaling keeps them from drowning the rare ones.
    scale = (np.bincount(col, value**2) / n) ** -0.25
    scale /= np.sqrt((np.bincount(row, value * scale[col], n) ** 2).mean())
    value = value * scale[col]

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.001, (len(used), DIMENSIONS))
    softmax = np.linalg.qr(rng.normal(0, 1, (DIMENSIONS, 2)))[0]
    bias = np.array([0.0, prior])
    target = np.stack([1 - labels, labels], axis=1)
    params = [embedding, softmax, bias]
    speeds = [np.zeros_like(p) for p in params]

    def spread(at: np.ndarray, by: np.ndarray, dense: np.ndarray, size: int) -> np.ndarray:
        """Product of the sparse text-by-bucket matrix, or of its transpose, with a dense one."""
        return np.stack([np.bincount(at, value * d[by], size) for d in dense.T], axis=1)

    for _ in range(EPOCHS):
        hidden = spread(row, col, embedding, n)
        z = hidden @ softmax + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) / n
        gradients = [spread(col, row, error @ softmax.T, len(used)), hidden.T @ error, error.sum(axis=0)]
        for param, gradient, speed in zip(params, gradients, speeds, strict=True):
            speed *= 0.9
            speed -= LEARNING_RATE * gradient
            param += speed
    odds[used] = embedding @ (softmax[:, 1] - softmax[:, 0]) * scale
    return ToxicityModel(odds, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``most`` labelled documents that aren't held out."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), "toxic")
    rows = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled"))
    sample = training_sample(rows.where("text is not null"), most).select("text", "toxic").toPandas()
    return train(list(sample["text"]), sample["toxic"].to_numpy(np.float32))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for every row of ``docs``.

    Whole texts are scored, and only texts. A null or empty text, or one of white space, gets the
    score of a text without words. Other columns are ignored; repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = pa.array([shared.value.score(t) for t in b[1].to_pylist()], pa.float64())
            yield pa.record_batch([b[0], scores], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that aren't predicted to be toxic, with all their columns, in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([shared.value.score(t) < 0.5 for t in b.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, by a model trained on ``labels``."""
    docs = read_table(spark, root, "documents")
    scores = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
