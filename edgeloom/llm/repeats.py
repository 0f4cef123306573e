"""Removes runs of words that already occurred earlier in the corpus.

Every document is cut into blocks of ten words that don't overlap. A run of
twenty words always holds one whole block, so all documents are searched with
every rolling window of ten words, and wherever one meets a block, the hit is
extended: the runs of twenty words around it are compared as wholes, and all
neighbouring ones that occurred before join to one maximal repeat.

Documents are dealt into groups of a few megabytes. A group sends each hash
once, whatever number of its documents hold it, packed with all others that go
to the same part of the hash space, and is told which of them others hold too.
So a passage that a third of all documents share costs one entry a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.common import BASE_WORDS, arrow_types, hashed_texts, mix, run_sums, table

BLOCK = 10
#: Bytes of text in a group of documents, and in a part of the hash space.
GROUP_BYTES, PART_BYTES = 8 << 20, 24 << 20
#: The lower 40 bits of a window's hash are sent, and its other bits choose the part.
LOW = np.uint64((1 << 40) - 1)
ONE = np.uint64(1)


class Windows:
    """Hashes of the windows of all texts of a group, for each word that starts one, and where they are."""

    def __init__(self, texts: list[bytes]):
        self.counts, hashes = hashed_texts(texts)
        self.ends = np.cumsum(self.counts)
        self.place = np.arange(len(hashes)) - np.repeat(self.ends - self.counts, self.counts)
        self.left = np.repeat(self.counts, self.counts) - self.place
        self.hashes = hashes

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words that start a window of ``size`` words, and its hash."""
        starts = np.flatnonzero(self.left >= size)
        return starts, mix(run_sums(self.hashes, BASE_WORDS, starts, starts + size))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(parts)


def texts_of(docs: pa.Table) -> tuple[list, list[bytes]]:
    """The ids and texts of a group in the order in which the first of equal runs is told: by id, then by text; null ids last."""
    ordered = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return ordered["doc_id"].to_pylist(), [t or b"" for t in ordered["text"].cast(pa.binary()).to_pylist()]


def by_part(parts: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each part's values, in their order."""
    order = np.argsort(parts, kind="stable")
    bounds = np.searchsorted(parts[order], np.arange(count + 1, dtype=np.uint64))
    for part in np.flatnonzero(np.diff(bounds)):
        yield int(part), order[bounds[part] : bounds[part + 1]]


def send_blocks(docs: pa.Table, parts: int) -> pa.Table:
    """A group's windows for each part of the hash space; an odd number marks one that is a block."""
    words = Windows(texts_of(docs)[1])
    starts, windows = words.of(BLOCK)
    windows = (windows & ~ONE) | (words.place[starts] % BLOCK == 0)
    values, times = np.unique(windows, return_counts=True)
    # a block that the group holds twice is sent twice, as it is a hit by itself
    values = np.concatenate([values, values[(times > 1) & (values & ONE > 0)]])
    packed = (values & LOW).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
    rows = [(part, packed[at].tobytes()) for part, at in by_part(part_of(values, parts), parts)]
    return pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "grp": pa.array([docs["grp"][0].as_py()] * len(rows), pa.int64()), "data": pa.array([r[1] for r in rows], pa.binary())})


def unpacked(data: list[bytes]) -> np.ndarray:
    values = np.zeros((sum(map(len, data)) // 5, 8), np.uint8)
    values[:, :5] = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 5)
    return values.view("<u8").ravel().astype(np.uint64)


def find_hits(sent: pa.Table) -> pa.Table:
    """For each group, those of its windows in this part that occur twice or more, at least once as a block."""
    data = sent["data"].to_pylist()
    values = unpacked(data)
    sender = np.repeat(np.arange(len(data)), [len(d) // 5 for d in data])
    order = np.argsort(values, kind="stable")
    windows, blocks = values[order] >> ONE, values[order] & ONE > 0
    starts = np.flatnonzero(np.diff(windows, prepend=~windows[:1]))
    hit = np.repeat((np.diff(starts, append=len(windows)) > 1) & np.logical_or.reduceat(blocks, starts), np.diff(starts, append=len(windows)))
    return replies(sent, sender[order][hit], windows[hit])


def replies(sent: pa.Table, sender: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each sender with the values found for it."""
    order = np.argsort(sender, kind="stable")
    ids, starts = np.unique(sender[order], return_index=True)
    data = [v.astype("<u8").tobytes() for v in np.split(values[order], starts[1:])] if len(ids) else []
    return pa.table({"grp": sent["grp"].take(pa.array(ids, pa.int64())), "part": sent["part"].take(pa.array(ids, pa.int64())), "data": pa.array(data, pa.binary())})


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of ``known``, which is sorted."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def send_runs(docs: pa.Table, hits: pa.Table, parts: int) -> pa.Table:
    """The runs around a group's hits, each with the document that holds it first, for each part of the hash space."""
    shift = np.uint64(40)
    known = np.sort(np.concatenate([np.empty(0, np.uint64), *((np.uint64(p) << shift) + np.frombuffer(d, "<u8") for p, d in zip(hits["part"].to_pylist(), hits["data"].to_pylist(), strict=True))]))
    ids, texts = texts_of(docs)
    words = Windows(texts)
    starts, windows = words.of(BLOCK)
    hit = np.zeros(len(words.place) + 1, np.int64)
    hit[starts + 1] = among((part_of(windows, parts) << shift) + ((windows & LOW) >> ONE), known)
    before = np.cumsum(hit)
    starts, runs = words.of(2 * BLOCK)
    around = before[starts + BLOCK + 1] > before[starts]
    runs, first = np.unique(runs[around], return_index=True)
    order = np.array([np.iinfo(np.int64).max if i is None else i for i in ids], np.int64)
    holder = order[np.searchsorted(words.ends, starts[around][first], "right")]
    rows = []
    for part, at in by_part(part_of(runs, parts), parts):
        at = at[np.argsort(holder[at], kind="stable")]
        ids, times = np.unique(holder[at], return_counts=True)
        rows.append((part, runs[at].astype("<u8").tobytes(), ids.astype("<i8").tobytes(), times.astype("<u4").tobytes()))
    columns = {name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate((("part", pa.int32()), ("data", pa.binary()), ("ids", pa.binary()), ("times", pa.binary())))}
    return pa.table({"part": columns["part"], "grp": pa.array([docs["grp"][0].as_py() if docs.num_rows else 0] * len(rows), pa.int64()), **{c: columns[c] for c in ("data", "ids", "times")}})


def find_earlier(sent: pa.Table) -> pa.Table:
    """For each group, those of its runs in this part that a document of another group holds earlier."""
    data = [np.frombuffer(d, "<u8") for d in sent["data"].to_pylist()]
    runs = np.concatenate(data)
    holder = np.concatenate([np.repeat(np.frombuffer(i, "<i8"), np.frombuffer(t, "<u4")) for i, t in zip(sent["ids"].to_pylist(), sent["times"].to_pylist(), strict=True)])
    sender = np.repeat(np.arange(len(data)), [len(d) for d in data])
    order = np.lexsort((sent["grp"].to_numpy()[sender], holder, runs))
    later = np.flatnonzero(runs[order][1:] == runs[order][:-1]) + 1
    return replies(sent, sender[order][later], runs[order][later])


def cut_repeats(docs: pa.Table, earlier: pa.Table, types: pa.Schema) -> pa.Table:
    """A group's documents without the runs that other groups hold earlier, or that it holds earlier itself."""
    ids, texts = texts_of(docs)
    known = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(d, "<u8") for d in earlier["data"].to_pylist())]))
    words = Windows(texts)
    starts, runs = words.of(2 * BLOCK)
    repeated = np.ones(len(runs), bool)
    repeated[np.unique(runs, return_index=True)[1]] = False
    at = starts[repeated | among(runs, known)]
    size = len(words.place) + 1
    gone = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + 2 * BLOCK, minlength=size)) > 0
    rows = []
    for doc_id, raw, n, end in zip(ids, texts, words.counts.tolist(), words.ends.tolist(), strict=True):
        own = gone[end - n : end]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
        stretches = list(zip(edges[::2], edges[1::2], strict=True))
        rows.append((doc_id, n, sum(e - s for s, e in stretches), stretches, kept_words(raw, stretches)))
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)


def kept_words(raw: bytes, gone: list[tuple[int, int]]) -> str:
    """The words outside the stretches ``gone``, joined by single spaces."""
    words = raw.split()
    for start, end in reversed(gone):
        del words[start:end]
    return b" ".join(words).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the words that a repeated run covers.

    A run is ``2 * BLOCK`` neighbouring words; it is repeated if the same words
    also start earlier, in a document with a smaller id or earlier in the same
    one. Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed
    stretches, as the first word's number and the one after the last) and
    ``kept``, the other words joined by single spaces. Runs are judged on the
    input, not on what is left.

    A null text has no words. Rows with one id count as documents in the order
    of their texts, so a repeated row loses its runs; those without an id come
    last. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # larger groups in a very large corpus keep enough hashes in each packed row
    groups = max(1, math.ceil(size / max(GROUP_BYTES, 6 * math.isqrt(size))))
    parts = max(1, math.ceil(size / PART_BYTES))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    # one shuffle of the texts serves all three passes over them
    dealt = docs.select("doc_id", "text", F.pmod(key, F.lit(groups)).alias("grp")).repartition("grp")
    sent = dealt.groupBy("grp").applyInArrow(lambda d: send_blocks(d, parts), "part int, grp long, data binary")
    hits = sent.groupBy("part").applyInArrow(find_hits, "grp long, part int, data binary")
    runs = dealt.groupBy("grp").cogroup(hits.groupBy("grp")).applyInArrow(lambda d, h: send_runs(d, h, parts), "part int, grp long, data binary, ids binary, times binary")
    earlier = runs.groupBy("part").applyInArrow(find_earlier, "grp long, part int, data binary")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, repeats array<struct<start: int, end: int>>, kept string"
    types = arrow_types(spark, schema)
    return dealt.groupBy("grp").cogroup(earlier.groupBy("grp")).applyInArrow(lambda d, e: cut_repeats(d, e, types), schema)


def without_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many of them a repeated run covers, and a digest of the others."""
    found = without_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
