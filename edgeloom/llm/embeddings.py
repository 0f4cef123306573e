"""Near-duplicate vectors by cross-polytope hashing, each candidate pair verified by its cosine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.common import arrow_types, as_batch, map_batches, mix, sorted_groups, table
from edgeloom.llm.components import Union
from edgeloom.operators.components import components
from edgeloom.session import stored

ROTATIONS = 2
#: The chance that a pair at the least cosine meets in no bucket; nearer pairs are missed more rarely.
MISS = 1e-4
#: Pairs and tables by which the chance to meet in one table is measured.
TRIAL_PAIRS, TRIAL_TABLES = 500, 8
#: As many as the upper bits of a key can tell apart, and stay positive.
MOST_TABLES = 512
#: Vectors of a bucket that one task holds; a larger bucket is compared block against block.
BLOCK = 2048
#: Vectors compared with all others of their task at once.
TILE = 64


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def bucket_keys(vectors: np.ndarray, labels: np.ndarray, tables: int) -> np.ndarray:
    """For each vector and table the keys of two buckets, sorted: its own and the next likeliest.

    A table turns the vectors ``ROTATIONS`` times at random and takes the
    nearest signed axis each time; the second bucket has the runner-up where
    the choice was closest. The upper bits of a key are the table's number.
    """
    rng = np.random.default_rng(13)
    width = padded_width(vectors.shape[1])
    padded, rows = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))), np.arange(len(vectors))
    out = np.empty((len(vectors), tables, 2), np.int64)
    for t in range(tables):
        best, second, gap = (np.empty((ROTATIONS, len(vectors)), kind) for kind in (np.uint64, np.uint64, float))
        for k in range(ROTATIONS):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            for home in (best, second):
                axis = size.argmax(1)
                home[k] = 2 * axis + (turned[rows, axis] > 0)
                gap[k] = size[rows, axis] if home is best else gap[k] - size[rows, axis]
                size[rows, axis] = -1
        closest, probe = gap.argmin(0), best.copy()
        probe[closest, rows] = second[closest, rows]
        for p, axes in enumerate((best, probe)):
            key = labels.astype(np.uint64)
            for axis in axes:
                key = mix(key * np.uint64(2 * width + 1) + axis + np.uint64(1))
            out[:, t, p] = ((key >> np.uint64(10)) | (np.uint64(t) << np.uint64(54))).view(np.int64)
    return np.sort(out, 2).reshape(len(vectors), -1)


def padded_width(width: int) -> int:
    """The power of two that vectors are padded to."""
    return 1 << max(1, (width - 1).bit_length())


def tables_needed(width: int, least: float) -> int:
    """The number of tables under which a pair at cosine ``least`` is missed with a chance of at most ``MISS``.

    Random pairs at that cosine show how often one table parts them, taken
    three standard errors high.
    """
    rng, labels = np.random.default_rng(17), np.zeros(TRIAL_PAIRS, np.int64)
    a, b = rng.normal(size=(2, TRIAL_PAIRS, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = least * a + np.sqrt(max(0.0, 1 - least**2)) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    x, y = (bucket_keys(v, labels, TRIAL_TABLES).reshape(TRIAL_PAIRS, TRIAL_TABLES, 2) for v in (a, b))
    parted = 1 - (x[:, :, :, None] == y[:, :, None]).any((2, 3)).mean()
    parted = parted + 3 * np.sqrt((parted * (1 - parted) + 1 / x.size) / (TRIAL_PAIRS * TRIAL_TABLES))
    tables = int(np.ceil(np.log(MISS) / np.log(parted))) if parted < 1 else MOST_TABLES + 1
    if tables > MOST_TABLES:
        raise ValueError(f"vectors of {width} numbers at cosine {least} need more than {MOST_TABLES} hash tables")
    return tables


def first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest key that two vectors share in each row; both hold two sorted keys per table."""
    none = np.iinfo(np.int64).max
    least = np.full(len(a), none)
    for t in range(0, a.shape[1], 2):
        for x in (t, t + 1):
            for y in (t, t + 1):
                least = np.minimum(least, np.where(a[:, x] == b[:, y], a[:, x], none))
    return least


def unit(vector: list | None) -> np.ndarray | None:
    """The vector in double precision with length 1, or none if it is null, zero or has a null or non-finite component."""
    if not vector or None in vector:
        return None
    v = np.array(vector, float)
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v = v / largest
    return v / np.linalg.norm(v)


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) for every row of (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if their labels are equal and their cosine is at
    least ``least``. Null labels and vectors without a direction link with
    nothing, nor do vectors of different lengths with each other. A pair at cosine ``least`` is missed with a chance below ``MISS``.
    Equal vectors are one class with a weight, so that copies are
    counted but never paired. Ids are expected to be unique and not null.
    """

    def directions(columns: dict) -> Iterator[tuple]:
        for vec_id, vector, label in zip(columns["vec_id"], columns["embedding"], columns["label"], strict=True):
            v = unit(vector) if label is not None else None
            yield vec_id, label, None if v is None else v.astype("<f8").tobytes()

    def hashed(columns: dict) -> Iterator[tuple]:
        by_size: dict[int, list[int]] = {}
        for i, v in enumerate(columns["vector"]):
            by_size.setdefault(len(v), []).append(i)
        for own in by_size.values():
            keys = bucket_keys(np.array([np.frombuffer(columns["vector"][i]) for i in own]), np.array([columns["label"][i] for i in own], np.int64), tables[padded_width(len(columns["vector"][own[0]]) // 8)])
            yield from ((columns["first"][i], columns["weight"][i], columns["vector"][i], k) for i, k in zip(own, keys.tolist(), strict=True))

    rows = stored(map_batches(vectors.select("vec_id", "embedding", F.col("label").cast("long")), "vec_id long, label long, vector binary", directions), "directions")
    classes = stored(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("weight")), "vector-classes")
    widths = classes.select((F.octet_length("vector") / 8).cast("int").alias("width")).distinct()
    padded = F.pow(F.lit(2), F.length(F.bin(F.col("width") - 1))).cast("int")  # few, however many widths there are
    tables = {r[0]: tables_needed(r[0], least) for r in widths.select(padded).distinct().collect()}
    keyed = stored(map_batches(classes, "first long, weight long, vector binary, keys array<long>", hashed), "vector-keys")

    one = keyed.select("first", F.explode(F.array_distinct("keys")).alias("key"))
    blocks = stored(one.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "buckets")
    members = (
        keyed.select("*", F.explode(F.array_distinct("keys")).alias("key")).join(blocks, "key")
        .withColumn("block", F.pmod(F.xxhash64("first"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "first", "weight", "vector", "keys", F.octet_length("vector").alias("size"))
    )
    place = ["key", "size", "i", "j"]
    schema = "a long, b long, n long"
    types = arrow_types(vectors.sparkSession, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, _, i, j), c in sorted_groups(batches, place):
            v, keys, block = np.array([np.frombuffer(x) for x in c["vector"]]), np.array(c["keys"]), np.array(c["block"])
            pairs = []
            for start in range(0, len(v), TILE):
                near = np.triu(v[start : start + TILE] @ v[start:].T >= least, 1) & ((block[start : start + TILE, None] != block[None, start:]) | (i == j))
                x, y = (at + start for at in np.nonzero(near))
                new = first_shared(keys[x], keys[y]) == key  # pairs that meet in several buckets count in the first
                pairs.append((x[new], y[new]))
            x, y = (np.concatenate(side) for side in zip(*pairs, strict=True))
            weight, first, union = np.array(c["weight"]), c["first"], Union()
            found = np.bincount(x, weight[y], len(first)) + np.bincount(y, weight[x], len(first))
            out = [(first[k], None, int(found[k])) for k in np.flatnonzero(found)]
            out += [(first[a], first[b], 0) for a, b in zip(x.tolist(), y.tolist(), strict=True) if union.join(a, b)]
            if out:
                yield as_batch(out, types)

    found = stored(members.repartition(*place).sortWithinPartitions(*place, "first").mapInArrow(compare, schema), "vector-links")
    counts = found.groupBy("a").agg(F.sum("n").alias("linked"))
    groups = components(found.where("b is not null").select("a", "b"))
    of_class = stored(
        classes.join(counts, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("id"), "left")
        .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")),
        "vector-components",
    )
    return (
        rows.join(of_class, ["label", "vector"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def near_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between all embeddings of a label with cosine 0.93 or more."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
