"""Training shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.common import table
from edgeloom.session import stored

SHARDS = 40
ROWS_PER_SLICE = 200_000


def interleave(docs: DataFrame, shards: int, *, source: str = "source", order: list[str], seed: int = 17) -> DataFrame:
    """Adds ``shard`` and ``slot`` to every row: shard sizes differ by one row at most.

    Rows are shuffled within their source by a seeded hash of the columns
    ``order`` and get their rank there as a fraction of the source's size.
    Sorted by this fraction, any run of rows holds every source in proportion,
    and the sorted rows are cut into equal shards. A row's place is the number
    of rows in earlier slices plus its place in its own slice, so that no
    source, however large, is ranked in one task.

    Null sources form a source of their own; rows alike in ``order`` are told
    apart by their place alone. An empty input gives an empty result. Columns
    named like the working columns (``_draw``, ``_slice``...) are not allowed.
    """
    total = docs.count()
    slices = max(256, total // ROWS_PER_SLICE)
    draw = F.xxhash64(F.lit(seed), *order)
    start = F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) / (1 << 20)
    rows = docs.withColumns({"_draw": draw, "_slice": F.pmod(F.shiftright(draw, 20), F.lit(slices))}).withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))

    of_source = Window.partitionBy("_source")
    before = (
        rows.groupBy("_source", "_slice").agg(F.count("*").alias("_n"))
        .withColumn("_before", F.sum("_n").over(of_source.orderBy("_slice")) - F.col("_n"))
        .withColumn("_all", F.sum("_n").over(of_source))
        .drop("_n")
    )
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_source", "_slice").orderBy("_draw", *order)))
    placed = (
        ranked.join(before, ["_source", "_slice"])
        .withColumn("_part", (F.col("_before") + F.col("_rank") - start) / F.col("_all"))
        .withColumn("_slice", F.least(F.floor(F.col("_part") * slices), F.lit(slices - 1)))
    )
    earlier = (
        placed.groupBy("_slice").agg(F.count("*").alias("_n"))
        .select("_slice", (F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")).alias("_earlier"))
    )
    place = F.col("_earlier") + F.row_number().over(Window.partitionBy("_slice").orderBy("_part", "_draw", "_source", *order)) - 1
    return (
        placed.join(earlier, "_slice")
        .withColumn("_place", place)
        .withColumn("shard", F.expr(f"cast(_place * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_source", "_slice", "_draw", "_rank", "_before", "_all", "_part", "_earlier", "_place")
    )


def mixed_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot; only its size and checksum are shuffled, never its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleave(stored(docs, "document-sizes"), SHARDS, order=["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
