"""A quality classifier over word vectors made by random indexing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from edgeloom.llm.common import TOKEN, Memo, fold, labelled_texts, summed_vector, table

BUCKETS, DIM = 1 << 15, 32
REACH = 2
HIDDEN = 16
SAMPLE_PER_CLASS = 3000

_buckets = Memo(lambda token: xxhash.xxh32_intdigest(token) % BUCKETS, 200_000)
_rng = np.random.default_rng(11)
#: Each bucket's index vector has two entries, 1 or -1, at these places.
PLACES, SIGNS = _rng.integers(0, DIM, (2, BUCKETS)), _rng.choice([-1.0, 1.0], (2, BUCKETS))


def token_buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words and runs of signs."""
    tokens = TOKEN.findall(text or "")
    return np.fromiter(map(_buckets.__getitem__, tokens), np.int64, len(tokens))


def add_contexts(total: np.ndarray, columns: dict) -> None:
    """Add the index vectors of the neighbours within ``REACH`` to each token's context vector."""
    gap = [np.full(REACH, BUCKETS)]
    tokens = np.concatenate([part for text in columns["text"] for part in (token_buckets(text), *gap)])
    for distance in range(1, REACH + 1):
        left, right = tokens[:-distance], tokens[distance:]
        inside = (left < BUCKETS) & (right < BUCKETS)
        for own, other in ((left[inside], right[inside]), (right[inside], left[inside])):
            for places, signs in zip(PLACES, SIGNS, strict=True):
                total[: BUCKETS * DIM] += np.bincount(own * DIM + places[other], signs[other], BUCKETS * DIM)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Context vectors of unit length, summed over all documents; their number is fixed."""
    vectors = summed_vector(documents, ["text"], BUCKETS * DIM, add_contexts).reshape(BUCKETS, DIM)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype("f4")


class QualityModel:
    """The mean and spread of a text's word vectors, one hidden layer, and a temperature."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.vectors = vectors
        self.parameters = [rng.normal(0, 0.2, (2 * DIM + 1, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
        self.centre, self.scale, self.temperature = np.zeros(2 * DIM + 1), np.ones(2 * DIM + 1), 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        """An empty text gives zeros; the last number tells short texts from long ones."""
        tokens = token_buckets(text)
        if not len(tokens):
            return np.zeros(2 * DIM + 1)
        found, times = np.unique(tokens, return_counts=True)  # each vector once, however long the text is
        own, share = self.vectors[found], times / len(tokens)
        mean = share @ own
        return np.concatenate([mean, np.sqrt(share @ (own - mean) ** 2), [np.log1p(len(tokens)) / 10]])

    def margins(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.parameters
        hidden = np.tanh((pooled - self.centre) / self.scale @ a + b)
        return hidden @ c + d[0], hidden

    def fit(self, pooled: np.ndarray, labels: np.ndarray, steps: int = 600, rate: float = 0.02) -> None:
        """Full-batch Adam steps, both classes weighing the same."""
        if not len(labels):
            return
        self.centre, self.scale = pooled.mean(0), pooled.std(0) + 1e-3
        x = (pooled - self.centre) / self.scale
        share = np.clip(labels.mean(), 0.01, 0.99)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        first, second = [np.zeros_like(p) for p in self.parameters], [np.zeros_like(p) for p in self.parameters]
        for step in range(1, steps + 1):
            margin, hidden = self.margins(pooled)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * weight
            back = np.outer(error, self.parameters[2]) * (1 - hidden**2)
            grads = [x.T @ back + 1e-4 * self.parameters[0], back.sum(0), hidden.T @ error + 1e-4 * self.parameters[2], np.array([error.sum()])]
            for p, g, m, v in zip(self.parameters, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)

    def calibrate(self, pooled: np.ndarray, labels: np.ndarray) -> None:
        """The temperature under which rows not fitted on are likeliest."""
        if len(labels):
            margin, choices = self.margins(pooled)[0], np.geomspace(0.25, 8, 40)
            loss = [np.logaddexp(0, np.where(labels == 1, -1, 1) * margin / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def scores(self, texts) -> np.ndarray:
        pooled = np.array([self.pooled(t) for t in texts]).reshape(-1, 2 * DIM + 1)
        return 1 / (1 + np.exp(-np.clip(self.margins(pooled)[0] / self.temperature, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Word vectors from all documents; the network from at most ``per_class`` labelled ones a class, outside fold 0.

    A fifth of the labelled documents sets the temperature. Without any, all texts score as good.
    """
    model = QualityModel(word_vectors(documents))
    rows = labelled_texts(documents, labels, "quality", per_class)
    if not rows:
        model.parameters = [np.zeros_like(p) for p in model.parameters[:3]] + [np.full(1, 30.0)]
        return model
    pooled, y = np.array([model.pooled(t) for t, _ in rows]).reshape(-1, 2 * DIM + 1), np.array([label for _, label in rows], int)
    cut = len(rows) - len(rows) // 5
    model.fit(pooled[:cut], y[:cut])
    model.calibrate(pooled[cut:], y[cut:])
    return model


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Adds ``name``, the probability that the whole ``text`` is of good quality, to every row; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.scores(texts), dtype=float)

    return docs.withColumn(name, score("text"))


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality and its verdict at 0.3."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_quality(documents, fit_quality(documents, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
