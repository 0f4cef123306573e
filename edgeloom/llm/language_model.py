"""Scores text with an n-gram model that lives in a Bloom filter.

The filter holds counts on a rough logarithmic scale: an n-gram whose count
reaches step s is entered once for each step up to s, and probing the steps in
turn gives the count back, a little high at times but never low.

The filter grows with the corpus, so it is cut into slices by ranges of hashes.
Texts are read in chunks. A chunk sends each slice the n-grams that fall into
it, each once, with its count in texts to learn from. The task that holds a
slice enters them, probes the finished slice for every n-gram it was sent, and
returns the steps in the same order. So each n-gram of a chunk travels once and
its step once, however large the corpus is, and no task holds more than a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.common import MIX_A, MIX_C, arrow_types, as_batch, fold, hashed_texts, mix, sorted_groups, table
from edgeloom.session import stored

BITS_PER_ENTRY, PROBES = 8, 5
#: Bytes of text per slice and per chunk; a longer text is a chunk of its own.
TEXT_PER_SLICE, TEXT_PER_CHUNK = 7_000_000, 8_000_000
#: Bytes of an n-gram's hash that are sent to a slice, after the bits that name the slice.
KEY_BYTES = 5
#: How much a pair of words leans on the count of its second word: by a fixed weight, and by the first word's count.
FIXED_WEIGHT, SHARE = 5.0, 1.0
START, END = mix(np.arange(2, dtype=np.uint64) + MIX_C)


def scale() -> np.ndarray:
    """The least count of each step: every count up to 5, then a quarter more each time."""
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, -(-steps[-1] * 5 // 4)))
    return np.array(steps)


STEPS = scale()
#: The count a step stands for: the middle of its range, and 0 for none.
VALUES = np.concatenate([[0.0], (STEPS[:-1] + STEPS[1:] - 1) / 2])


def places(keys: np.ndarray, step: int, bits: int) -> Iterator[np.ndarray]:
    """The keys' places for a step, one array for each probe, among fewer than 2**32 bits."""
    a = mix(keys + np.uint64(step * int(MIX_C) % 2**64))
    b = mix(a) | np.uint64(1)
    for _ in range(PROBES):
        yield (a >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)
        a = a + b


def filter_slice(keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY) -> np.ndarray:
    """The bits, one a byte, of distinct keys and their counts."""
    steps = np.searchsorted(STEPS, counts, "right")
    bits = np.zeros(max(64, int(steps.sum()) * bits_per_entry), bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        for at in places(keys[steps >= step], step, len(bits)):
            bits[at] = True
    return bits


def probed_steps(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest step of each key, found by probing one step after the other until one is missing; 0 for none."""
    found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
    for step in range(1, len(STEPS)):
        held = np.ones(len(left), bool)
        for at in places(keys[left], step, len(bits)):
            held &= bits[at]
        left = left[held]
        if not len(left):
            break
        found[left] = step
    return found


@dataclass
class Smoothing:
    """The totals that turn counts into probabilities."""

    weight: float  # of all words' counts as the filter gives them
    unseen: float  # probability of a word that the corpus lacks

    def log10(self, of_word: np.ndarray, of_before: np.ndarray, of_pair: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after the word before it, from the steps of their counts.

        A word alone has its share of all counts, less the mass of unseen
        words, which count as one word. A pair's count is smoothed by it.
        """
        of_word, of_before, of_pair = VALUES[of_word], VALUES[of_before], VALUES[of_pair]
        single = np.where(of_word > 0, (1 - self.unseen) * of_word / self.weight, self.unseen)
        lean = FIXED_WEIGHT + SHARE * of_before
        return np.log10((np.minimum(of_pair, of_before) + lean * single) / (of_before + lean))


def token_stream(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end; of each token with the one before it; and each text's first place."""
    sizes, hashes = hashed_texts([(t or "").encode().lower() for t in texts])
    ends = np.cumsum(sizes)
    words, starts = np.insert(hashes, ends, END), ends - sizes + np.arange(len(sizes))
    before = np.concatenate([[START], words[:-1]])
    before[starts] = START
    return words, mix(before * MIX_A + mix(words)), starts


def distinct_keys(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, without their last bit, and how often each occurs where ``learn`` is 1."""
    tagged = np.sort(keys & ~np.uint64(1) | learn.astype(np.uint64))
    first = np.flatnonzero(np.diff(tagged >> np.uint64(1), prepend=~np.uint64(0)))
    return tagged[first] & ~np.uint64(1), np.add.reduceat((tagged & np.uint64(1)).astype(np.int64), first)


def packed_counts(counts: np.ndarray) -> bytes:
    """A byte for each count, and after those eight more for each count from 255 on."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<i8").tobytes()


def unpacked_counts(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", offset=size)
    return counts


def short_keys(keys: np.ndarray, slices: int) -> np.ndarray:
    """The part of each key that tells it from others of its slice."""
    return keys << np.uint64(slices.bit_length() - 1) >> np.uint64(64 - 8 * KEY_BYTES)


def chunks_of(rows: DataFrame) -> DataFrame:
    """The texts in rows of some megabytes, numbered and stored, since they are read twice and must keep their order."""
    kind = dict(rows.dtypes)["doc_id"]
    schema = f"size long, doc_id array<{kind}>, text array<string>, learn array<boolean>, wanted array<boolean>"
    types = arrow_types(rows.sparkSession, schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "learn", "wanted")), strict=True):
                held.append(row)
                size += 1 + len(row[1] or "")
                if size >= TEXT_PER_CHUNK:
                    yield as_batch([(size, *map(list, zip(*held, strict=True)))], types)
                    held, size = [], 0
        if held:
            yield as_batch([(size, *map(list, zip(*held, strict=True)))], types)

    gathered = rows.select("doc_id", "text", "learn", "wanted").mapInArrow(gather, schema)
    return stored(gathered.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")


def counted_ngrams(chunks: DataFrame, slices: int) -> DataFrame:
    """For each chunk, slice and order (1: words, 2: pairs): the steps of the chunk's n-grams in the order of their hashes, and exact counts of words.

    The first row of each slice also holds the totals of its words.
    """
    sent = "chunk long, slice int, ngram int, keys binary, counts binary"
    sent_types = arrow_types(chunks.sparkSession, sent)
    answer = "chunk long, slice int, ngram int, steps binary, counts binary, tokens long, words long, once long, weight double"
    answer_types = arrow_types(chunks.sparkSession, answer)
    start_slice = int(START) >> (65 - slices.bit_length())
    start_key = short_keys(np.array([START & ~np.uint64(1)]), slices)[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, texts, learn = (batch[c][row].as_py() for c in ("chunk", "text", "learn"))
                words, pairs, starts = token_stream(texts)
                learn = np.array(learn)
                of_token = np.repeat(learn, np.diff(starts, append=len(words)))
                for order, every, tags in ((1, np.append(words, np.full(len(starts), START)), np.append(of_token, learn)), (2, pairs, of_token)):
                    keys, counts = distinct_keys(every, tags)
                    cuts = np.searchsorted(keys >> np.uint64(65 - slices.bit_length()), np.arange(slices + 1, dtype=np.uint64))
                    short = short_keys(keys, slices).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                    yield as_batch([(chunk, s, order, short[a:b].tobytes(), packed_counts(counts[a:b])) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a], sent_types)

    def enter_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (s, order), c in sorted_groups(batches, ["slice", "ngram"]):
            sizes = [len(k) // KEY_BYTES for k in c["keys"]]
            wide = np.zeros((sum(sizes), 8), np.uint8)
            wide[:, :KEY_BYTES] = np.frombuffer(b"".join(c["keys"]), np.uint8).reshape(-1, KEY_BYTES)
            keys, at = np.unique(wide.view("<u8")[:, 0], return_inverse=True)
            counts = np.bincount(at, np.concatenate([unpacked_counts(d, n) for d, n in zip(c["counts"], sizes, strict=True)])).astype(np.int64)
            known = counts > 0
            steps = probed_steps(filter_slice(keys[known], counts[known], BITS_PER_ENTRY), keys).astype(np.uint8)[at]
            totals = (0, 0, 0, 0.0)
            if order == 1:
                real = counts[known & ~((keys == start_key) & (s == start_slice))]
                totals = (int(real.sum()), len(real), int((real == 1).sum()), float(VALUES[np.searchsorted(STEPS, real, "right")].sum()))
            end = 0
            for chunk, size in zip(c["chunk"], sizes, strict=True):
                begin, end = end, end + size
                yield as_batch([(chunk, s, order, steps[begin:end].tobytes(), packed_counts(counts[at[begin:end]]) if order == 1 else b"", *totals)], answer_types)
                totals = (0, 0, 0, 0.0)

    keys = chunks.select("chunk", "text", "learn").mapInArrow(count, sent)
    return stored(keys.repartition(slices, "slice").sortWithinPartitions("slice", "ngram").mapInArrow(enter_and_probe, answer), "ngram-steps")


def scored(rows: DataFrame) -> DataFrame:
    """For every row (``doc_id``, ``text``, ``learn``, ``wanted``) that is ``wanted`` what ``score`` returns, learnt from the rows with ``learn``."""
    chunks = chunks_of(rows)
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    found = counted_ngrams(chunks, 1 << max(3, (size // TEXT_PER_SLICE).bit_length()))
    total, vocabulary, once, weight = found.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once", "weight"))).first()
    smoothing = Smoothing(max(weight, 1.0), (once + 1) / (total + 2))
    scale_of_all = float(np.log10(total + 0.5 * (vocabulary + 1)))
    kind = dict(rows.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    types = arrow_types(rows.sparkSession, schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, texts, wanted, parts = (batch[c][row].as_py() for c in ("doc_id", "text", "wanted", "parts"))
                parts.sort(key=lambda p: (p["ngram"], p["slice"]))
                of_words, of_pairs = (np.frombuffer(b"".join(p["steps"] for p in parts if p["ngram"] == n), np.uint8) for n in (1, 2))
                counts = np.concatenate([unpacked_counts(p["counts"], len(p["steps"])) for p in parts if p["ngram"] == 1])
                words, pairs, starts = token_stream(texts)
                distinct = np.unique(np.append(words, START) & ~np.uint64(1))
                at = np.searchsorted(distinct, words & ~np.uint64(1))
                pairs &= ~np.uint64(1)
                before = np.concatenate([at[:1], at[:-1]])
                before[starts] = np.searchsorted(distinct, START & ~np.uint64(1))
                logs = smoothing.log10(of_words[at], of_words[before], of_pairs[np.searchsorted(np.unique(pairs), pairs)])
                sizes = np.diff(starts, append=len(words))
                known, base, full = (np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64)[at], np.log10(counts + 0.5)[at], logs))
                columns = (sizes, known, np.full(len(ids), total), base - sizes * scale_of_all, full)
                yield as_batch([r for r, w in zip(zip(ids, *(x.tolist() for x in columns), strict=True), wanted, strict=True) if w], types)

    parts = found.groupBy("chunk").agg(F.collect_list(F.struct("slice", "ngram", "steps", "counts")).alias("parts"))
    # one kind of join at every size, so that its cost grows in proportion
    return chunks.hint("merge").join(parts, "chunk").select("doc_id", "text", "wanted", "parts").mapInArrow(measure, schema)


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) its log10 probability and a baseline, both learnt from ``training``.

    ``n_tokens`` counts words and one end; ``n_known`` those that ``training``
    holds; ``train_tokens`` is the size of ``training``. ``base_score`` adds
    one half to every word's exact count. A null text is the end alone. With
    an empty ``training`` all words are unseen. Repeated rows stay, and other
    columns are ignored. Where both are parts of one table, ``scored`` reads it once.
    """
    yes, no = F.lit(True), F.lit(False)
    return scored(docs.select("doc_id", "text", no.alias("learn"), yes.alias("wanted")).union(training.select(F.lit(None), "text", yes, no)))


def text_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the documents outside fold 1."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", (fold() != 1).alias("learn"), F.lit(True).alias("wanted"))
    return scored(documents).select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
