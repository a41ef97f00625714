"""Quality classifier: averaged subword embeddings with a softmax output.

A document is the mean of the learned vectors of its words and of the three-
and four-byte pieces inside words, each hashed to a row of one table, and of a mark
for each word that repeats the one before it. A linear
layer and softmax turn the mean into class probabilities. Stochastic gradient
descent in NumPy trains both on a bounded sample of labelled documents.

The output layer is linear in the mean, so for scoring each table row is
reduced to its share of the class margin; the result is the same.

A null or empty text has the score of the bias alone. Rows are independent, so
repeated rows score alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.llm.text import SPACED_WORDS, mix, raw_text, slices, split_words

BUCKETS = 1 << 18
PIECES = (3, 4)
#: Labelled documents that the classifier is trained on at most.
LABELLED_ROWS = 6_000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words and pieces of each text, and the text that each belongs to."""
    words = split_words(data, offsets, SPACED_WORDS)
    buckets, owners = [words.hashes % np.uint64(BUCKETS)], [words.owner()]
    owner, lengths = words.owner(), words.ends - words.starts
    # One more row of the table stands for a word that repeats the one before it.
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    buckets.append(np.zeros(len(again), dtype=np.uint64))
    owners.append(owner[again])
    for n in PIECES:
        # Pieces start at each byte of a word but its last n - 1; shorter words have none.
        count = np.maximum(lengths - n + 1, 0)
        begin = np.repeat(words.starts, count) + np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        code = np.full(len(begin), n, dtype=np.uint64)
        for k in range(n):
            code = code << np.uint64(8) | data[begin + k]
        buckets.append(mix(code) % np.uint64(BUCKETS))
        owners.append(np.repeat(owner, count))
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


@dataclass(frozen=True)
class Classifier:
    """Margin of class 1 over class 0: each table row's share, and the bias."""

    shares: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of class 1 of each text."""
        data, offsets = raw_text(column)
        rows, owner = features(data, offsets)
        total = np.bincount(owner, self.shares[rows], len(column))
        margin = total / np.maximum(np.bincount(owner, minlength=len(column)), 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def train(texts: pa.Array, labels: np.ndarray, width: int = 12, epochs: int = 6, rate: float = 0.5,
          seed: int = 7) -> Classifier:
    """Fit embeddings and softmax weights, one document a step, with a rate that falls to zero."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
    out, bias = np.zeros((2, width), np.float32), np.zeros(2, np.float32)
    documents = []
    for row in range(len(texts)):
        found, counts = np.unique(features(*raw_text(texts.slice(row, 1)))[0], return_counts=True)
        documents.append((found.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    step, steps = 0, epochs * len(documents)
    for _ in range(epochs):
        for row in rng.permutation(len(documents)):
            now = rate * (1 - step / steps)
            step += 1
            found, weight = documents[row]
            mean = weight @ table[found]
            logits = out @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[row]] -= 1
            pull = error @ out
            out -= now * np.outer(error, mean)
            bias -= now * error
            # A text's mean spreads one gradient over all its rows; scaling by their number keeps rare rows learning.
            table[found] -= now * np.outer(np.minimum(weight * len(found), 4), pull)
    return Classifier(table @ (out[1] - out[0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                most_rows: int = LABELLED_ROWS) -> Classifier:
    """Train on at most ``most_rows`` whole labelled texts, chosen by a hash of ``key``."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .select(F.col(key), F.col(label).alias("_label"))
              .orderBy(F.xxhash64(F.lit("quality"), F.col(key)), key, "_label").limit(most_rows))
    sample = (docs.select(key, F.col(text).cast("binary").alias("_text")).join(F.broadcast(chosen), key)
              .toArrow().combine_chunks().sort_by([(key, "ascending"), ("_label", "ascending")]))
    if not len(sample):
        return Classifier(np.zeros(BUCKETS, np.float32), 0.0)
    return train(sample["_text"].combine_chunks(), sample["_label"].to_numpy())


def quality_score(spark, model: Classifier, text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is of good quality, from its whole text alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [shared.value.score(x.column("text")) for x in slices([pa.record_batch({"text": column})], "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(F.col(text).cast("binary"))
