"""Helpers shared by the corpus operators: tokens, hashes, stored tables, labelled samples."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIX_A, MIX_B, MIX_C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


#: Longer words are rarely repeated, so they aren't remembered: a memo's memory is bounded in scripts without spaces too.
LONGEST_REMEMBERED = 64


class Memo(dict):
    """A bounded per-worker memo: ``memo[key]`` computes a missing value, and a full memo starts afresh."""

    def __init__(self, compute: Callable, limit: int = 150_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if isinstance(key, (str, bytes)) and len(key) > LONGEST_REMEMBERED:
            return self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_word_hashes = Memo(xxhash.xxh64_intdigest, 300_000)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """Maximal runs of characters other than ASCII white space, as UTF-8; ``lower`` folds A-Z only."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def mix(values: np.ndarray) -> np.ndarray:
    """A second round of hashing, so that all bits of the result depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(31))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = mix(out) + hashes[k : k + n]
    return mix(out)


#: Odd numbers, so that they have an inverse modulo 2**64, and a random number for each byte.
BASE_BYTES, BASE_WORDS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MIX_C)
WORD_BYTES = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])
SLICE_BYTES = 1 << 19


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    return _powers(base, max(n - 1, 1).bit_length())[:n]


def run_sums(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each run of values their sum, the k-th one times ``base`` to the k, modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(base, len(values)))])
    return (total[ends] - total[starts]) * powers(pow(base, -1, 1 << 64), len(values) + 1)[starts]


def hashed_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and a 64-bit hash for each word of all of them, without a Python object a word.

    Words are maximal runs of bytes other than ASCII white space.
    """
    joined = b"\n".join(texts)
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    open_sum, open_length = 0, 0  # of a word that the last slice began and did not end
    for offset in range(0, len(joined), SLICE_BYTES):
        data = np.frombuffer(joined, np.uint8, min(SLICE_BYTES, len(joined) - offset), offset)
        edges = np.flatnonzero(np.diff(WORD_BYTES[data], prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        sums = run_sums(BYTE_VALUES[data], BASE_BYTES, first, last)
        if open_length:
            if len(first) and first[0] == 0:
                sums[0] = (open_sum + int(sums[0]) * pow(BASE_BYTES, open_length, 1 << 64)) % (1 << 64)
                first[0] = -open_length
            else:
                starts.append(np.array([offset - open_length]))
                hashes.append(np.array([open_sum], np.uint64))
            open_length = 0
        if len(last) and last[-1] == len(data):
            open_sum, open_length = int(sums[-1]), len(data) - int(first[-1])
            first, sums = first[:-1], sums[:-1]
        starts.append(first + offset)
        hashes.append(sums)
    if open_length:
        starts.append(np.array([len(joined) - open_length]))
        hashes.append(np.array([open_sum], np.uint64))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return np.diff(np.searchsorted(np.concatenate(starts), bounds)), mix(np.concatenate(hashes))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


MARKS = 1 << 20


def perhaps_in(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Adds ``_perhaps``: false only if no row of ``ids`` (one column) equals ``column``.

    It tells ids apart by a hash with ``MARKS`` values, so at most so many rows
    are broadcast, and wide rows that a join can't need are never shuffled.
    """
    marks = ids.select(F.pmod(F.xxhash64(ids.columns[0]), F.lit(MARKS)).alias("_mark")).distinct().withColumn("_perhaps", F.lit(True))
    marked = df.withColumn("_mark", F.pmod(F.xxhash64(column), F.lit(MARKS))).join(F.broadcast(marks), "_mark", "left")
    return marked.drop("_mark").withColumn("_perhaps", F.coalesce("_perhaps", F.lit(False)))


def map_batches(df: DataFrame, schema: str, function: Callable[[dict], Iterable[tuple]], step: int = 1000) -> DataFrame:
    """Apply ``function`` to the columns of at most ``step`` rows at a time; it yields output rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = list(function(batch.slice(start, step).to_pydict()))
                if rows:
                    yield as_batch(rows, types)

    types = arrow_types(df.sparkSession, schema)
    return df.mapInArrow(run, schema)


def arrow_types(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def as_batch(rows: list[tuple], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, dict]]:
    """The groups of an input sorted by ``keys``, one at a time: (key, columns)."""
    key, held = None, None
    for batch in batches:
        columns = batch.to_pydict()
        tags = list(zip(*(columns[k] for k in keys), strict=True))
        start = 0
        for end in range(1, len(tags) + 1):
            if end < len(tags) and tags[end] == tags[start]:
                continue
            if held is None or tags[start] != key:
                if held is not None:
                    yield key, held
                key, held = tags[start], {c: [] for c in columns}
            for c, values in columns.items():
                held[c].extend(values[start:end])
            start = end
    if held is not None:
        yield key, held


#: Vectors that are summed into one at each level of merging.
MERGED_AT_ONCE = 1000


def summed_vector(df: DataFrame, columns: list[str], size: int, add: Callable[[np.ndarray, dict], None], slices: int = 16) -> np.ndarray:
    """The sum over all rows of a vector of ``size`` numbers, a fixed size whatever the input.

    ``add(total, columns)`` adds some rows to a task's own vector. Each task
    sends it on in ``slices`` parts. These are summed in two levels, each part
    of ``MERGED_AT_ONCE`` tasks on its own first.
    """
    part = -(-size // slices)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, any_rows = np.zeros(part * slices), False
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                add(total, batch.slice(start, 500).to_pydict())
                any_rows = True
        if any_rows:
            group = TaskContext.get().partitionId() // MERGED_AT_ONCE
            yield as_batch([(s, group, total[s * part : (s + 1) * part].astype("<f4").tobytes()) for s in range(slices)], types)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for s, group, data in zip(*(batch[c].to_pylist() for c in ("slice", "tasks", "data")), strict=True):
                sums[s, group] = sums.get((s, group), 0) + np.frombuffer(data, "<f4").astype(float)
        if sums:
            yield as_batch([(s, group, v.astype("<f4").tobytes()) for (s, group), v in sums.items()], types)

    schema = "slice int, tasks int, data binary"
    types = arrow_types(df.sparkSession, schema)
    merged = df.select(*columns).mapInArrow(partial, schema).repartition("slice", "tasks").mapInArrow(merge, schema)
    rows = merged.withColumn("tasks", F.lit(0)).repartition(slices, "slice").mapInArrow(merge, schema).collect()
    out = np.zeros(part * slices)
    for r in rows:
        out[r["slice"] * part : (r["slice"] + 1) * part] = np.frombuffer(r["data"], "<f4")
    return out[:size]


def fold(column: str = "doc_id", folds: int = 5) -> F.Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def sampled_labels(labels: DataFrame, column: str, value: int, limit: int) -> DataFrame:
    """At most ``limit`` ids labelled ``value``: those whose hashes are smallest."""
    picked = labels.where((F.col(column) == value) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(column).alias("label"))
    return picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def labelled_texts(documents: DataFrame, labels: DataFrame, column: str, limit: int, held_out: int = 0) -> list[tuple[str, int]]:
    """Texts and labels to fit a classifier on: at most ``limit`` ids a class, none of the fold ``held_out``.

    An id with both labels, or on several documents, gives a row for each.
    """
    rest = labels.where(fold() != held_out)
    ids = sampled_labels(rest, column, 0, limit).union(sampled_labels(rest, column, 1, limit))
    rows = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label").collect()
    return [(r["text"] or "", int(r["label"])) for r in sorted(rows, key=lambda r: (xxhash.xxh64_intdigest(str(r["doc_id"])), r["text"] or "", r["label"]))]


TOKEN = re.compile(r"\w+|[^\w\s]+")
