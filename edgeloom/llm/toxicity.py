"""A convolutional classifier for toxic text, fitted in numpy and applied to every document."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from edgeloom.llm.common import Memo, fold, labelled_texts, table

BUCKETS, DIM, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
SAMPLE_PER_CLASS = 2500
WORD = re.compile(r"\w+")
#: Frequent function words, by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the and of to that is",
    "de": "der die und das ist nicht",
    "fr": "le les et des est une",
    "es": "el los y por las del",
}
_LANGUAGE_OF = {w: k for k, (_, words) in enumerate(FUNCTION_WORDS.items(), 1) for w in words.split()}


def _word_code(word: str) -> int:
    """Three 16-bit buckets (the word and its first four and five letters) and the language it speaks for."""
    parts = (word, word[:4] + "~", word[:5] + "~")
    return sum((xxhash.xxh32_intdigest(p) % BUCKETS) << (16 * k) for k, p in enumerate(parts)) | _LANGUAGE_OF.get(word, 0) << 48


_codes = Memo(_word_code, 200_000)


def word_codes(text: str | None) -> np.ndarray:
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(_codes.__getitem__, words), np.int64, len(words))


def language(codes: np.ndarray) -> int:
    """The language with most function words in a text, 0 if it has none."""
    found = np.bincount(codes >> 48, minlength=len(FUNCTION_WORDS) + 1)[1:]
    return int(found.argmax()) + 1 if found.any() else 0


class TextConvolution:
    """Hashed word embeddings, filters over one to three words, the strongest answer of each, and a logistic layer."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (BUCKETS, DIM)).astype("f4")
        # one column per filter and place in its window
        self.filters = rng.normal(0, 0.3, (DIM, sum(WIDTHS) * FILTERS)).astype("f4")
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype("f4")
        self.bias = np.float32(0)
        self.shift = np.zeros(len(FUNCTION_WORDS) + 1)

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        return self.words[codes & 0xFFFF] + self.words[(codes >> 16) & 0xFFFF] + self.words[(codes >> 32) & 0xFFFF]

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter over a text, at least 0, and the place where it starts."""
        answers = np.vstack([self.vectors(codes) @ self.filters, np.zeros((max(WIDTHS), self.filters.shape[1]), "f4")])
        best, at, n, column = [], [], max(len(codes), 1), 0
        for width in WIDTHS:
            total = answers[:n, column : column + FILTERS]
            for k in range(1, width):
                total = total + answers[k : n + k, column + k * FILTERS : column + (k + 1) * FILTERS]
            column += width * FILTERS
            at.append(total.argmax(0))
            best.append(total.max(0))
        return np.maximum(np.concatenate(best), 0), np.concatenate(at)

    def margin(self, codes: np.ndarray, step: int = 50_000) -> float:
        """The log-odds of a whole text; a long one is read in overlapping parts."""
        best = self.responses(codes[: step + 2])[0]
        for start in range(step, len(codes), step):
            best = np.maximum(best, self.responses(codes[start : start + step + 2])[0])
        return float(best @ self.out + self.bias)

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 4, rate: float = 0.05, seed: int = 5) -> None:
        """Stochastic gradient steps with rates that shrink where gradients were large."""
        rng = np.random.default_rng(seed)
        seen_words, seen_filters, seen_out = np.full(BUCKETS, 1e-2, "f4"), np.full_like(self.filters, 1e-2), np.full_like(self.out, 1e-2)
        for _ in range(epochs):
            for i in rng.permutation(len(texts)):
                codes = texts[i]
                best, at = self.responses(codes)
                error = np.float32(1 / (1 + np.exp(-np.clip(best @ self.out + self.bias, -30, 30))) - labels[i])
                back = error * self.out * (best > 0)
                grad_out = error * best
                seen_out += grad_out**2
                self.out -= rate * grad_out / np.sqrt(seen_out)
                self.bias -= rate * error
                if not len(codes):
                    continue
                column = 0
                for w, width in enumerate(WIDTHS):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    for k in range(width):
                        places = at[own] + k
                        inside = places < len(codes)
                        code = codes[np.minimum(places, len(codes) - 1)]
                        g = back[own] * inside
                        columns = slice(column, column + FILTERS)
                        grad_filter = self.vectors(code).T * g
                        grad_words = self.filters[:, columns].T * g[:, None]
                        seen_filters[:, columns] += grad_filter**2
                        self.filters[:, columns] -= rate * grad_filter / np.sqrt(seen_filters[:, columns])
                        for b in (code & 0xFFFF, (code >> 16) & 0xFFFF, (code >> 32) & 0xFFFF):
                            np.add.at(seen_words, b, (grad_words**2).mean(1))
                            np.add.at(self.words, b, -rate * grad_words / np.sqrt(seen_words[b])[:, None])
                        column += FILTERS

    def calibrate(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """For each guessed language, the log-odds where the two classes are best told apart become probability one half."""
        margins, spoken = np.array([self.margin(t) for t in texts]), np.array([language(t) for t in texts])
        everywhere = best_cut(margins, labels)
        for k in range(len(self.shift)):
            own = spoken == k
            enough = min((labels[own] == 0).sum(), (labels[own] == 1).sum()) >= 20
            self.shift[k] = best_cut(margins[own], labels[own]) if enough else everywhere

    def score(self, text: str | None) -> float:
        codes = word_codes(text)
        return float(1 / (1 + np.exp(np.clip(self.shift[language(codes)] - self.margin(codes), -30, 30))))


def best_cut(margins: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that leaves fewest rows on the wrong side; 0 without rows."""
    if not len(margins):
        return 0.0
    order = np.argsort(margins, kind="stable")
    m, y = margins[order], labels[order]
    wrong = np.concatenate([[0], np.cumsum(y == 1)]) + np.concatenate([np.cumsum((y == 0)[::-1])[::-1], [0]])
    edges = np.concatenate([[m[0] - 1], (m[1:] + m[:-1]) / 2, [m[-1] + 1]])
    least = edges[wrong == wrong.min()]
    return float(least[len(least) // 2])


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> TextConvolution:
    """Fit on at most ``per_class`` documents a class, outside fold 0; a fifth of them sets the thresholds.

    Without any labelled document the model scores every text as clean.
    """
    rows = labelled_texts(documents, labels, "toxic", per_class)
    codes, y = [word_codes(t) for t, _ in rows], np.array([label for _, label in rows], int)
    model, cut = TextConvolution(), len(rows) - len(rows) // 5
    if not rows:
        model.out[:], model.bias = 0, np.float32(-30)
        return model
    model.fit(codes[:cut], y[:cut])
    model.calibrate(codes[cut:], y[cut:])
    return model


def with_toxicity(docs: DataFrame, model: TextConvolution, name: str = "score") -> DataFrame:
    """Adds ``name``, the probability that the whole ``text`` is toxic, to every row; a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(name, score("text"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its verdict at one half."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, table(spark, tables_dir, "labels"))
    scored = with_toxicity(documents, model)
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
