"""Aligns the tokens of two tokenizers over the same texts, and counts which tokens stand for each other.

Texts are encoded and aligned a few megabytes at a time, in Arrow. Both token
lists are flattened, running sums of token lengths give each token's end in
its document, and a join on (document, end) finds the ends that both share.
Between two shared ends lies a group; tokens whose bytes overlap are linked.
Spark adds up how many documents link a pair of ids, over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.common import arrow_types, table
from edgeloom.llm.packing import encoding
from edgeloom.session import stored

#: Characters of text that are aligned at once; a longer text is taken by itself.
AT_ONCE = 400_000
#: So many of the commonest pairs are broadcast with their counts; the others are joined.
COMMON_PAIRS = 500_000
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
ALIGNED = f"{COUNTS}, pairs array<long>, times array<int>"


class TwoTokenizers:
    """A byte-level vocabulary (``a``), fed a space and the text, and one of pieces (``b``), which adds that space."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a = encoding(byte_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size_a, size_b = self.a.n_vocab, self.b.get_piece_size()
        self.bytes_a = pa.array([self.a.decode_single_token_bytes(i) for i in range(size_a)], pa.large_binary())
        pieces = [self.b.id_to_piece(i) for i in range(size_b)]
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary())
        # every id as text, once with each sign that can follow it
        self.written = pa.array([f"{i}{sign}" for sign, size in ((",", size_a), ("|", size_a), (",", size_b), (";", size_b), ("", size_b)) for i in range(size)], pa.large_string())
        self.more_a, self.last_a, self.more_b, self.last_b, self.final_b = np.cumsum([0, size_a, size_a, size_b, size_b])

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Both encodings of texts, and for each text whether the bytes of both spell it out."""
        a = [self.a.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        b = [np.array(ids, np.int32) for ids in self.b.encode(texts, num_threads=1)]
        raw = [b" " + t.encode() for t in texts]
        right = np.ones(len(texts), bool)
        for lists, spelled in ((a, self.bytes_a), (b, self.bytes_b)):
            joined = spelled.take(pa.array(np.concatenate(lists).astype(np.int32)))
            ends = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum([0] + [len(ids) for ids in lists])]
            data = memoryview(joined.buffers()[2] or b"").cast("B")
            right &= [data[start:end] == text for start, end, text in zip(ends, ends[1:], raw, strict=False)]
        return as_lists(a), as_lists(b), right


def as_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(x) for x in arrays]), pa.int32()), pa.array(values.astype(np.int32)))


@lru_cache(maxsize=2)
def two_tokenizers(byte_file: str, piece_file: str) -> TwoTokenizers:
    return TwoTokenizers(byte_file, piece_file)


def token_ends(lists: pa.ListArray, spelled: pa.Array, side: str) -> pa.Table:
    """One row per token: its place among all tokens, and a key of its document (upper bits) and the end of its bytes there."""
    document = pc.list_parent_indices(lists).cast(pa.int64())
    total = pc.cumulative_sum(pc.binary_length(spelled).take(lists.flatten()))
    starts = pa.concat_arrays([pa.array([0], total.type), total]).take(lists.offsets[:-1])
    return pa.table({"end": pc.add(pc.shift_left(document, 40), pc.subtract(total, starts.take(document))), side: pa.array(np.arange(len(total), dtype=np.int32))})


def align(both: TwoTokenizers, a: pa.ListArray, b: pa.ListArray) -> pa.Table:
    """Counts, digest and linked id pairs of texts that both encodings spell out; one row per text, none of them empty."""
    joined = token_ends(a, both.bytes_a, "a").join(token_ends(b, both.bytes_b, "b"), "end", join_type="full outer", use_threads=False)
    joined = joined.take(pc.sort_indices(joined["end"]))
    both_end = joined.filter(pc.and_(pc.is_valid(joined["a"]), pc.is_valid(joined["b"])))
    document, shared = (pc.shift_right(t["end"], 40).to_numpy() for t in (joined, both_end))
    # a stretch between two neighbouring ends lies in the next token of either side to end
    ids_a, ids_b = (lists.flatten().take(pc.fill_null_backward(joined[side]).combine_chunks()) for lists, side in ((a, "a"), (b, "b")))
    links = pa.table({"document": document, "pair": pc.add(pc.shift_left(ids_a.cast(pa.int64()), 32), ids_b.cast(pa.int64()))})
    pairs = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    pairs = pairs.take(pc.sort_indices(pairs["document"]))
    per_text = np.concatenate([[0], np.cumsum(np.bincount(pairs["document"].to_numpy(), minlength=len(a)))]).astype(np.int32)
    return pa.table({
        "n_a": pc.list_value_length(a).cast(pa.int64()),
        "n_b": pc.list_value_length(b).cast(pa.int64()),
        "n_groups": pa.array(np.bincount(shared, minlength=len(a))),
        "n_links": pa.array(np.bincount(document, minlength=len(a))),
        "groups_sha256": pa.array(group_digests(both, a, b, both_end["a"].to_numpy(), both_end["b"].to_numpy())),
        "pairs": pa.ListArray.from_arrays(pa.array(per_text), pairs["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(pa.array(per_text), pairs["count_all"].cast(pa.int32()).combine_chunks()),
    })


def group_digests(both: TwoTokenizers, a: pa.ListArray, b: pa.ListArray, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; the last tokens of all groups are given."""
    written_a, written_b = a.flatten().to_numpy() + both.more_a, b.flatten().to_numpy() + both.more_b
    written_a[last_a] += both.last_a - both.more_a
    written_b[last_b] += both.last_b - both.more_b
    bounds_a, bounds_b = a.offsets.to_numpy(), b.offsets.to_numpy()
    written_b[bounds_b[1:] - 1] += both.final_b - both.last_b
    # a token's place in the written text: after all earlier tokens of its own side and the other side's earlier groups
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    order = np.empty(len(written_a) + len(written_b), np.int64)
    order[np.arange(len(written_a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = written_a
    order[np.arange(len(written_b)) + np.repeat(last_a + 1, sizes_b)] = written_b
    text = both.written.take(pa.array(order))
    ends = np.frombuffer(text.buffers()[1], np.int64)[bounds_a.astype(np.int64) + bounds_b]
    data = memoryview(text.buffers()[2])
    return [hashlib.sha256(data[start:end]).hexdigest() for start, end in zip(ends, ends[1:], strict=False)]


def few_texts(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold at most ``AT_ONCE`` characters, or one text."""
    start, total = 0, 0
    for k, n in enumerate(lengths):
        if total + n > AT_ONCE and k > start:
            yield start, k
            start, total = k, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs`` its ``doc_id``, counts of tokens, groups and links, a digest, and its linked pairs.

    ``pairs`` holds each pair once, as ``a * 2**32 + b``, and ``times`` how
    often it is linked. A text that is null, empty or not spelled out by both
    vocabularies has zeros and an empty digest. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_tokenizers(byte_file, piece_file)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, end in few_texts([len(t) for t in texts]):
                part = [k for k in range(start, end) if texts[k]]
                found = None
                if part:
                    a, b, right = both.encode([texts[k] for k in part])
                    part = np.array(part)[right]
                    if len(part):
                        found = align(both, a.filter(pa.array(right)), b.filter(pa.array(right)))
                yield spread_out(batch["doc_id"].slice(start, end - start), np.asarray(part, int) - start, found, types)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, {ALIGNED}"
    types = arrow_types(docs.sparkSession, schema)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def spread_out(doc_ids: pa.Array, rows: np.ndarray, found: pa.Table | None, types: pa.Schema) -> pa.RecordBatch:
    """All ids with what was found for some ``rows`` of them; the others get zeros, '' and empty lists."""
    nothing = {"groups_sha256": "", "pairs": [], "times": []}
    blank = pa.table({f.name: pa.array([nothing.get(f.name, 0)], f.type) for f in list(types)[1:]})
    place = np.zeros(len(doc_ids), np.int64)
    place[rows] = np.arange(1, len(rows) + 1)
    full = (pa.concat_tables([blank, found.cast(blank.schema)]) if found else blank).take(pa.array(place)).combine_chunks()
    return pa.RecordBatch.from_arrays([doc_ids, *(c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in full.columns)], schema=types)


def pair_counts(found: DataFrame) -> DataFrame:
    """For each linked ``pair`` of ids, the number ``n`` of rows that hold it, and whether no pair of its first id has more."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            here = pa.table({"pair": batch["pairs"].flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"])
            both = pa.concat_tables([held, here]) if held else here
            held = both.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
            if held.num_rows > 1_000_000:
                yield from held.to_batches()
                held = None
        if held:
            yield from held.to_batches()

    counts = stored(found.select("pairs").mapInArrow(partial, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # one row per id of a vocabulary, so it can be broadcast
    return counts.join(F.broadcast(most), first == most["a"]).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_pair_counts(found: DataFrame, counts: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """Adds ``n_best``, the links whose pair is a best one, and ``count_sum``, the sum of all links' counts.

    The ``common`` pairs with the highest counts are looked up in a broadcast.
    A pair beyond them is in fewer than one of ``common`` of all pair rows, so
    the join that looks up the others has no hot key.
    """
    top = counts.orderBy(F.desc("n"), "pair").limit(common).toArrow().sort_by("pair")
    sent = found.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        for batch in batches:
            offsets = batch["pairs"].offsets.to_numpy() - batch["pairs"].offsets[0].as_py()
            codes, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pair, codes), max(len(pair) - 1, 0))
            known = pair[at] == codes if len(pair) else np.zeros(len(codes), bool)
            sums = []
            for value in (best, n):
                running = np.zeros(len(codes) + 1, np.int64)
                running[1:][known] = times[known] * value[at[known]]
                sums.append(pa.array(np.diff(np.cumsum(running)[offsets])))
            rest = pa.array(np.concatenate([[0], np.cumsum(~known)])[offsets], pa.int32())
            lists = [pa.ListArray.from_arrays(rest, pa.array(v[~known])) for v in (codes, times.astype(np.int32))]
            kept = [batch[c] for c in batch.schema.names if c not in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([*kept, *sums, *lists], schema=types)

    columns = [f"{name} {kind}" for name, kind in found.dtypes if name not in ("pairs", "times")]
    schema = ", ".join([*columns, "n_best long", "count_sum long", "pairs array<long>", "times array<int>"])
    types = arrow_types(found.sparkSession, schema)
    looked = stored(found.mapInArrow(look_up, schema), "common-pairs")
    # rows with one id and digest hold the same pairs, so one of them is enough
    rare = looked.where("size(pairs) > 0").select("doc_id", "groups_sha256", F.explode(F.arrays_zip("pairs", "times")).alias("p")).distinct()
    sums = rare.join(counts, F.col("p.pairs") == counts["pair"]).groupBy(F.col("doc_id").alias("_id"), F.col("groups_sha256").alias("_digest")).agg(
        F.sum(F.when(F.col("best"), F.col("p.times")).otherwise(0)).alias("_best"), F.sum(F.col("n") * F.col("p.times")).alias("_sum"))
    both = looked.join(sums, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("groups_sha256") == F.col("_digest")), "left")
    return both.select("doc_id", *[c.split()[0] for c in COUNTS.split(", ")], *[(F.col(c) + F.coalesce(x, F.lit(0))).alias(c) for c, x in (("n_best", "_best"), ("count_sum", "_sum"))])


def aligned_tokens_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual its links are in the whole corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = stored(aligned(table(spark, tables_dir, "documents"), *files), "aligned")
    return with_pair_counts(found, pair_counts(found))
