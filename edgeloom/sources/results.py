"""Result sinks and state snapshots.

Path results are written as ``id<TAB>distance<SPACE>prev`` lines and rank
results as ``id<TAB>rank`` lines, one file set per output folder, in
ascending id: a global sort range-partitions the rows, so part files are
themselves in id order and reading them in name order gives the sorted
result. An existing output folder is an error, never overwritten.

Vertex state is saved as Parquet with a fixed schema so a stopped run can
resume from it; loading applies the same schema, so a saved table and a
fresh one are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeloom.functions.text import java_double

PATH_STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("distance", T.LongType()),
        T.StructField("hops", T.IntegerType()),
        T.StructField("prev", T.LongType()),
    ]
)

RANK_STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("dangling", T.BooleanType()),
    ]
)


def order_by_id(result: DataFrame) -> DataFrame:
    """Rows in ascending numeric id (a range-partitioned global sort)."""
    return result.orderBy(F.col("id").asc())


def distance_lines(paths: DataFrame) -> DataFrame:
    """``id<TAB>distance<SPACE>prev`` text per row, plain decimal integers."""
    return paths.select(
        "id",
        F.concat(
            F.col("id").cast("string"), F.lit("\t"), F.col("distance").cast("string"), F.lit(" "),
            F.col("prev").cast("string"),
        ).alias("value"),
    )


def rank_lines(ranks: DataFrame) -> DataFrame:
    """``id<TAB>rank`` text per row, the rank in Java double notation."""
    return ranks.select("id", F.concat(F.col("id").cast("string"), F.lit("\t"), java_double(F.col("rank"))).alias("value"))


def _write_sorted_text(lines: DataFrame, path: str) -> None:
    lines.orderBy("id").select("value").write.mode("errorifexists").text(path)


def write_distances(paths: DataFrame, path: str) -> None:
    """Write path results as sorted text lines into a new folder."""
    _write_sorted_text(distance_lines(paths), path)


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write rank results as sorted text lines into a new folder."""
    _write_sorted_text(rank_lines(ranks), path)


def read_distances(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of path result lines: line, id, distance, prev."""
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "[\\t ]")
    return raw.select(
        F.col("value").alias("line"),
        parts.getItem(0).cast("bigint").alias("id"),
        parts.getItem(1).cast("bigint").alias("distance"),
        parts.getItem(2).cast("bigint").alias("prev"),
    )


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Parse a folder of rank result lines: line, id, rank."""
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "\\t")
    return raw.select(
        F.col("value").alias("line"),
        parts.getItem(0).cast("bigint").alias("id"),
        parts.getItem(1).cast("double").alias("rank"),
    )


def save_state(state: DataFrame, path: str, schema: T.StructType = PATH_STATE) -> None:
    """Save vertex state as Parquet in a new folder, in the fixed schema."""
    state.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
        "errorifexists"
    ).parquet(path)


def load_state(spark: SparkSession, path: str, schema: T.StructType = PATH_STATE) -> DataFrame:
    """Load vertex state saved by :func:`save_state`."""
    return spark.read.schema(schema).parquet(path)
