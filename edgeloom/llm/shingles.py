"""Documents that share most of their word n-grams, found with prefix trees.

Texts with equal n-gram sets are one class and only its smallest id goes on.
Bands of minimum hashes bring together whatever may be similar; the chance that
a pair at the least similarity meets in no band is below ``MISSED``. Each
neighbourhood is then joined exactly: its sets go into a trie, and a set walks
the trie, sharing the overlap with all sets below a node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.common import arrow_types, as_batch, hash_words, map_batches, perhaps_in, sorted_groups, table, window_hashes, words_of
from edgeloom.llm.components import Union
from edgeloom.operators.components import components
from edgeloom.session import stored

MISSED = 1e-9
ROWS_PER_BAND = 6
#: Sets that one trie holds, about; a larger neighbourhood is dealt over several.
BLOCK = 128


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, no words give none."""
    hashes = hash_words(words_of(text))
    return np.unique(window_hashes(hashes, min(size, len(hashes)) or 1))


def bands_for(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS_PER_BAND)))


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """For each set that isn't empty, a key per band: a hash of ``ROWS_PER_BAND`` minimum hashes."""
    rng = np.random.default_rng(29)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    values, keys = np.concatenate(sets), np.zeros((len(sets), bands), np.uint64)
    for band in range(bands):
        for _ in range(ROWS_PER_BAND):
            flip, factor = rng.integers(0, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((values ^ flip) * (factor | np.uint64(1)), starts)
            keys[:, band] = (keys[:, band] ^ (least >> np.uint64(11))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    return keys


def packed_set(values: np.ndarray) -> bytes:
    """The upper 40 bits of each hash."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpacked_set(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view(">u8").ravel().astype(np.int64)


class Trie:
    """Sets as paths of ranks, the commonest element first, so that similar sets share long paths.

    ``nodes`` are (elements on the way here from the parent, children, sets that end here,
    smallest and largest set size below, whether all sets below are known to be linked).
    """

    def __init__(self, sets: list[np.ndarray]):
        values, times = np.unique(np.concatenate(sets), return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, -times))] = np.arange(len(values))
        self.width = int((times > 1).sum())  # ranks from here on occur in one set only and can't overlap
        self.sizes = [len(s) for s in sets]
        self.paths = []
        for s in sets:
            r = np.sort(rank[np.searchsorted(values, s)])
            self.paths.append(r[: np.searchsorted(r, self.width)])
        order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">u4").tobytes())
        self.root = self.build(order, 0)

    def build(self, members: list[int], depth: int) -> list:
        """A node for sorted ``members`` that agree on their first ``depth`` elements; deeper nodes wait on a stack."""
        root: list = []
        todo = [(members, depth, root)]
        while todo:
            own, start, home = todo.pop()
            first, last = self.paths[own[0]], self.paths[own[-1]]
            shared = min(len(first), len(last))
            apart = np.flatnonzero(first[start:shared] != last[start:shared])
            end = start + int(apart[0]) if len(apart) else shared
            ends = [i for i in own if len(self.paths[i]) == end]
            sizes = [self.sizes[i] for i in own]
            node = [first[start:end], [], ends, min(sizes), max(sizes), False, own[0]]
            home.append(node)
            rest = [i for i in own if len(self.paths[i]) > end]
            k = 0
            while k < len(rest):
                j, head = k, self.paths[rest[k]][end]
                while j < len(rest) and self.paths[rest[j]][end] == head:
                    j += 1
                todo.append((rest[k:j], end, node[1]))
                k = j
        return root[0]

    def links(self, percent: int, known: list[int]) -> Iterator[tuple[int, int]]:
        """Pairs of linked sets that connect all that are linked, directly or through others.

        Sets with the same ``known`` group count as connected from the start.
        """
        union, first = Union(), {}
        for i, group in enumerate(known):
            union.join(first.setdefault(group, i), i)
        for probe, path in enumerate(self.paths):
            size = self.sizes[probe]
            mark = np.zeros(self.width + 1, bool)
            mark[path] = True
            after = np.concatenate([np.cumsum(mark[::-1])[::-1], [0]])  # the probe's elements from a rank on
            stack = [(self.root, 0)]
            while stack:
                node, overlap = stack.pop()
                edge, children, ends, least, most, linked, some = node
                if most * 100 < size * percent or size * 100 < least * percent or (linked and union.find(some) == union.find(probe)):
                    continue
                overlap += int(np.count_nonzero(mark[edge]))
                left = after[edge[-1] + 1] if len(edge) else after[0]
                # sets are linked if 100 * overlap >= percent * union, the union being both sizes less the overlap
                if (100 + percent) * (overlap + left) < percent * (size + least):
                    continue
                for i in ends:
                    if i < probe and (100 + percent) * overlap >= percent * (size + self.sizes[i]) and union.join(i, probe):
                        yield i, probe
                stack += [(child, overlap) for child in children]
                if not linked:
                    root = union.find(some)
                    node[5] = all(c[5] and union.find(c[6]) == root for c in children) and all(union.find(i) == root for i in ends)


def described(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Each document's set: its size, two hashes that tell it from others, its band keys and its elements."""

    def describe(columns: dict) -> Iterator[tuple]:
        sets = [shingle_set(text, size) for text in columns["text"]]
        keys = iter(band_keys(full, bands).view(np.int64).tolist()) if (full := [s for s in sets if len(s)]) else iter(())
        for row, s in zip(columns["row"], sets, strict=True):
            if len(s):
                yield row, len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(s * s).view(np.int64)), next(keys), packed_set(s)
            else:
                yield row, 0, 0, 0, [], b""

    return map_batches(docs, "row long, n_shingles long, sum long, check long, bands array<long>, elements binary", describe, 200)


def tried(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``known`` groups whose sets (``elements``) meet in a ``cell``; each cell is one trie."""
    schema = "a long, b long"
    types = arrow_types(members.sparkSession, schema)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in sorted_groups(batches, ["cell"]):
            known = columns["known"]
            if len(set(known)) > 1 and (found := [(known[a], known[b]) for a, b in Trie([unpacked_set(e) for e in columns["elements"]]).links(percent, known)]):
                yield as_batch(found, types)

    return members.select("cell", "known", "elements").repartition("cell").sortWithinPartitions("cell", "known").mapInArrow(link, schema)


def merged(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the groups (``known``) that ``links`` join named after the smallest of them."""
    least = stored(components(links), "linked").select(F.col("id").alias("known"), F.col("component").alias("least"))
    return stored(rows.join(least, "known", "left").select("component", "row", F.coalesce("least", "known").alias("known")), "groups")


def grouped(near_sets: DataFrame, percent: int) -> DataFrame:
    """(``component``, ``row``, ``known``) for the sets of all neighbourhoods; ``known`` is the smallest row linked with ``row``.

    A neighbourhood of at most ``BLOCK`` sets is one trie. A larger one is dealt
    into tries of about that size, then one set stands for each group found, and
    so on while that at least halves them, so a large group of near copies costs
    time in proportion to its size. Last, sets of groups still apart are tried
    against each other, but never sets of the same group.
    """
    rows = near_sets.select("component", "row", F.col("row").alias("known"))
    leaders, large = rows, None
    while True:
        cells = stored(leaders.groupBy("component").agg(F.count("*").alias("n")), "cells")
        placed = leaders.join(cells, "component").select("row", "known", F.xxhash64("component", F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / BLOCK))).alias("cell"))
        rows = merged(rows, tried(near_sets.select("row", "elements").join(placed, "row"), percent))
        if large is None:
            large = cells.where(F.col("n") > BLOCK).select("component")
        before = cells.join(large, "component", "left_semi").agg(F.sum("n")).first()[0] or 0
        leaders = rows.where("row = known").join(large, "component", "left_semi")
        if leaders.count() * 2 > before or not before:
            break
    if not before:
        return rows

    groups = stored(rows.join(large, "component", "left_semi").groupBy("component", "known").agg(F.count("*").alias("n")), "group-sizes")
    small = F.coalesce(F.sum(F.when(F.col("n") <= BLOCK, F.col("n"))), F.lit(0))
    apart = groups.groupBy("component").agg(F.count("*").alias("groups"), F.greatest(F.ceil(small / BLOCK), F.lit(1)).alias("pools")).where("groups > 1")
    own = F.when(F.col("n") > BLOCK, F.col("known"))
    part = F.when(own.isNull(), F.pmod(F.xxhash64("known"), "pools")).otherwise(F.pmod(F.xxhash64("row"), F.ceil(F.col("n") / BLOCK)))
    placed = rows.join(groups.join(apart, "component"), ["component", "known"]).select("component", "row", "known", own.alias("own"), F.xxhash64("component", own, part).alias("cell"))
    placed = stored(placed, "placed-sets")
    cells = stored(placed.select("component", "cell", "own").distinct(), "set-cells")
    others = cells.select("component", F.col("cell").alias("other"), F.col("own").alias("other_own"))
    pairs = cells.join(others, "component").where("cell <= other and (own is null or other_own is null or own != other_own)")
    ends = pairs.select(F.xxhash64("cell", "other").alias("pair"), F.explode(F.array_distinct(F.array("cell", "other"))).alias("cell"))
    members = near_sets.select("row", "elements").join(placed.select("row", "known", "cell"), "row").join(ends, "cell")
    return merged(rows, tried(members.select(F.col("pair").alias("cell"), "known", "elements"), percent))


def joined(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(``row``, ``n_shingles``, ``component``) for every row (``row`` a unique long, ``text``).

    Two rows are linked if at least ``percent`` of all their distinct runs of
    ``size`` words are in both; the component is the smallest row reachable.
    Empty texts are linked with nothing, exact copies always are.
    """
    sets = stored(described(docs, size, bands_for(percent)), "shingle-sets")
    same = ["n_shingles", "sum", "check"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("first")), "set-classes")
    firsts = sets.join(classes.select("first"), F.col("row") == F.col("first"), "left_semi")
    keys = stored(firsts.select("row", F.posexplode("bands").alias("band", "key")).select("row", F.xxhash64("band", "key").alias("key")), "band-keys")
    shared = stored(keys.groupBy("key").agg(F.min("row").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b"), "shared-keys")
    near = stored(components(keys.join(shared, "key").select(F.col("row").alias("a"), "b")), "neighbourhoods")
    wide = perhaps_in(sets.select("row", "elements"), "row", near.select("id")).where("_perhaps")
    near_sets = stored(wide.join(near.hint("merge"), F.col("row") == F.col("id")).select("component", "row", "elements"), "near-sets")
    found = grouped(near_sets, percent).select(F.col("row").alias("id"), F.col("known").alias("component"))
    of_class = stored(classes.join(found, F.col("first") == F.col("id"), "left").select(*same, F.coalesce("component", "first").alias("component")), "class-components")
    return sets.select("row", *same).join(of_class, same, "left").select("row", "n_shingles", F.coalesce("component", "row").alias("component"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of linked texts its first row stays, with all its columns.

    Null and empty texts stay. Ids play no part, so they may be null or repeat.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("kept"), F.monotonically_increasing_id().alias("row")), "numbered-texts")
    groups = joined(rows.select("row", "kept.text"), size, percent)
    copies = stored(groups.where("row != component").select("row"), "copies")
    checked = perhaps_in(rows, "row", copies)
    alone = checked.where("not _perhaps").select("kept.*")
    return alone.union(checked.where("_perhaps").join(copies.hint("merge"), "row", "left_anti").select("kept.*"))


def near_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents of which 90 of 100 three-word runs are the same."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    return joined(docs, 3, 90).select(F.col("row").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
