"""Packs tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.common import arrow_types, as_batch, map_batches, sorted_groups, table

#: Where byte-level BPE splits a text before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END = 0
DOCS_PER_GROUP = 25_000
PIECES = "piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizer's JSON file, whose ids are also the order of its merges.

    In the file a printable byte stands for itself, and the k-th other byte for character 256 + k.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a whole text; the name of an added token in it becomes that token."""
    return encoding(path).encode_to_numpy(text or "", allowed_special="all").astype("<u4")


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def sum_of_squares(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) for each piece, taken in the given order.

    A piece goes where the sum, over all gaps, of the squared number of open
    bins with that gap becomes smallest; a new bin is one of the choices. Ties
    go to the fullest bin. Lengths lie between 1 and ``capacity``.
    """
    count = np.zeros(capacity + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    out, made = [], 0
    for size in lengths:
        # the change of the sum for each gap that could be left: one bin leaves its gap, and one comes to the gap that is left
        change = 2 * (count[: capacity - size + 1] - count[size:]) + 2
        change[0] = 1 - 2 * count[size]
        fits = count[size:] > 0
        # a new bin leaves no gap behind
        change[-1] = 2 * count[capacity - size] + 1 if size < capacity else 0
        fits[-1] = True
        left = int(np.where(fits, change, 4 * len(lengths) + 4).argmin())
        gap = left + size
        if gap == capacity:
            home, made = made, made + 1
        else:
            home = bins[gap].pop()
            count[gap] -= 1
        out.append((home, capacity - gap))
        if left:
            bins[left].append(home)
            count[left] += 1
    return out


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, group_docs: int = DOCS_PER_GROUP) -> DataFrame:
    """One row per piece of each document (``doc_id``, ``text``), with the sequence and offset it goes to.

    A document is its ids and an end id 0; only one longer than ``capacity`` is
    cut. Pieces are dealt by hash into groups of about ``group_docs`` documents,
    and each group is packed by itself, longest piece first, which leaves a few
    sequences per group unfilled. A null or empty text is the end id alone.
    Repeated rows are packed as often as they occur; other columns are ignored.
    """

    def pieces(columns: dict) -> Iterator[tuple]:
        for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
            ids = np.append(token_ids(text, tokenizer), np.uint32(END)).astype("<u4")
            for k, (start, length) in enumerate(cut(len(ids), capacity)):
                yield doc_id, k, start, length, crc32(ids[start : start + length].tobytes())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (group,), c in sorted_groups(batches, ["_group"]):
            rows = sorted(zip(c["doc_id"], c["piece"], c["start"], c["length"], c["ids_crc32"], strict=True), key=lambda r: (-r[3], r[4], r[0] is None, r[0] or 0, r[1]))
            places = sum_of_squares([r[3] for r in rows], capacity)
            yield as_batch([(*r, (group << 32) + home, offset) for r, (home, offset) in zip(rows, places, strict=True)], types)

    kind = dict(docs.dtypes)["doc_id"]
    groups = max(1, docs.count() // group_docs)
    schema = f"doc_id {kind}, {PIECES}, sequence_id long, offset long"
    types = arrow_types(docs.sparkSession, schema)
    dealt = map_batches(docs.select("doc_id", "text"), f"doc_id {kind}, {PIECES}", pieces, 200).withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.repartition(groups, "_group").sortWithinPartitions("_group").mapInArrow(packed, schema)


def packed_sequences_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
