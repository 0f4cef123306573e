"""Quality rules: counts that tell broken text, and how much more a text resembles trusted text than the raw corpus."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from edgeloom.llm.common import MIX_A, TOKEN, Memo, perhaps_in, summed_vector, table, window_hashes, words_of

BUCKETS = 1 << 16
#: A text is kept if its mean log-ratio a feature (natural logarithm) is at least this.
LEAST_RATIO = -0.25
SYMBOLS = re.compile(r"[#*$%&|<>]")
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"

_hashes = Memo(xxhash.xxh64_intdigest, 500_000)


def features(text: str | None) -> np.ndarray:
    """Buckets of all words, runs of signs and neighbouring pairs of them."""
    tokens = TOKEN.findall(text or "")
    h = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = ((h[:-1] * MIX_A) ^ h[1:]) >> np.uint64(7)
    return (np.concatenate([h, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more, its first occurrence included."""
    windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), size)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    steps[starts] += 1
    steps[starts + size] -= 1
    return int((np.cumsum(steps) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each bucket, the logarithm of its share of trusted text over its share of all text.

    Trusted are all documents whose ids are in ``trusted``, which may be as many as there are.
    """

    def add(total: np.ndarray, columns: dict) -> None:
        for text, good in zip(columns["text"], columns["trusted"], strict=True):
            counts = np.bincount(features(text), minlength=BUCKETS)
            total[:BUCKETS] += counts
            if good:
                total[BUCKETS : 2 * BUCKETS] += counts

    ids = trusted.where("doc_id is not null").select("doc_id").distinct()
    split = perhaps_in(documents.select("doc_id", "text"), "doc_id", ids).withColumn("_perhaps", F.col("_perhaps") & F.col("doc_id").isNotNull())
    joined = split.where("_perhaps").join(ids.withColumn("trusted", F.lit(True)).hint("merge"), "doc_id", "left").select("text", "trusted")
    marked = joined.union(split.where("not _perhaps").select("text", F.lit(None).cast("boolean")))
    counts = summed_vector(marked, ["text", "trusted"], 2 * BUCKETS, add)
    raw, target = counts[:BUCKETS], counts[BUCKETS:]
    if not target.any():
        return np.zeros(BUCKETS)
    share = (raw + 1) / (raw + 1).sum()
    return np.log((target + BUCKETS * share) / (target.sum() + BUCKETS) / share)


def with_rules(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Adds the counts of the whole ``text`` and its mean log-ratio to every row; a null text has none and ratio 0."""
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    @pandas_udf(COUNTS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            words, found = words_of(text, lower=False), features(text)
            rows.append((
                len(words), len(text) - sum(map(text.count, SPACES)), len(SYMBOLS.findall(text)), repeated_lines(text), repeated_words(words),
                float(sent.value[found].mean()) if len(found) else 0.0,
            ))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COUNTS.split(", ")])

    return docs.withColumn("_rules", measure("text")).select("*", "_rules.*").drop("_rules")


#: The white space that separates words.
SPACES = " \t\n\r\x0b\x0c"


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept. Trusted text is that of all documents labelled good."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = log_ratios(documents, table(spark, tables_dir, "labels").where("quality = 1"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        with_rules(documents, ratios).drop("text")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("log_ratio") >= LEAST_RATIO))
    )
