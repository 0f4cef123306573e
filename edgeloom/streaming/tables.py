"""Streaming edge ingestion and incrementally maintained vertex tables.

Each micro-batch is reduced to a keyed partial aggregate (counts per vertex,
first and last sighting, new adjacency entries, hourly activity) and written
into its own ``batch_id=N`` folder of a table. The write for batch N always
replaces that one folder, so a batch that is replayed after a restart (the
checkpoint records offsets, and Spark re-runs an unfinished batch with the
same offsets) overwrites its own output instead of adding to it: every input
row is counted exactly once.

Readers merge the batch partials by key (sum counts, min/max times, concatenate
lists), which is the upsert: the table holds one logical row per key however
many batches touched it. The partial aggregates run inside each batch with a
map-side combine, so a hot vertex costs one row per batch, not one per edge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import endpoint_rows
from edgeloom.sources import edge_text


def _batch_writer(table: str, partial: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return write


def run_stream(
    spark: SparkSession,
    source_path: str,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream Parquet files at ``source_path`` through ``on_batch`` until all available input is done.

    Progress lives in ``checkpoint``; calling again after a stop resumes from
    the first batch not yet committed.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = source_path
    if _is_file(spark, source_path):
        # A file stream source watches a folder; a single file is picked out by name.
        folder, _, name = source_path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    query = (
        reader.parquet(folder)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def _children(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folders of ``path`` named ``prefix`` and a number, by that number, if their writer finished them.

    A name may go on after a dot: a later attempt at the same number.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return {}
    found = {}
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        number = name[len(prefix):].partition(".")[0]
        done = status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if done and name.startswith(prefix) and number.isdigit():
            found[int(number)] = name
    return dict(sorted(found.items()))


def _compacted(table: str) -> str:
    return f"{table.rstrip('/')}.compacted"


def _read(spark: SparkSession, table: str, through: int | None = None) -> DataFrame:
    """The table's partial rows: the newest compacted base plus every later batch.

    With ``through``, batches after it are left out, so a compaction never
    folds in a batch that a running stream writes meanwhile.
    """
    bases = _children(spark, _compacted(table), "upto=")
    batches = spark.read.parquet(table)
    if through is not None:
        batches = batches.where(F.col("batch_id") <= through)
    if not bases:
        return batches.drop("batch_id")
    upto = max(bases)
    base = spark.read.option("basePath", f"{_compacted(table)}/{bases[upto]}").parquet(f"{_compacted(table)}/{bases[upto]}")
    # batch_id is a partition column, so the filter prunes whole batch folders.
    newer = batches.where(F.col("batch_id") > upto).drop("batch_id")
    return base.unionByName(newer)


def compact(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Fold every batch written so far into a new base, so reads stop growing with history.

    ``merge`` combines partial rows into partial rows of the same shape (the
    keyed sums, minima, maxima or list concatenations of the table). The base
    goes to a new ``upto=N`` folder beside the table; nothing is deleted, and
    readers switch to it once it is complete. Returns N, the last batch folded.

    Only batches before the first unfinished one are folded in. Without new
    ones nothing is written, and a base left unfinished is passed over.
    """
    written, newest = _children(spark, table, "batch_id="), max(_children(spark, _compacted(table), "upto="), default=-1)
    upto = newest
    while upto + 1 in written:
        upto += 1
    if upto > newest:
        merge(_read(spark, table, through=upto)).write.parquet(f"{_compacted(table)}/upto={upto}.{uuid.uuid4().hex[:12]}")
    return upto


# --- edge ingestion --------------------------------------------------------


def ingest_edges(spark: SparkSession, lines_path: str, edges_table: str, quarantine_table: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Validate streamed edge lines; append triples of valid lines, quarantine the rest."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        judged = edge_text.judge_lines(batch)
        judged.persist()
        try:
            edges = edge_text.valid_triples(judged, weighted=True, keep=("line_id",))
            edges.write.mode("overwrite").parquet(f"{edges_table.rstrip('/')}/batch_id={batch_id}")
            edge_text.quarantine(judged, weighted=True).write.mode("overwrite").parquet(
                f"{quarantine_table.rstrip('/')}/batch_id={batch_id}"
            )
        finally:
            judged.unpersist()

    run_stream(spark, lines_path, checkpoint, on_batch, max_files_per_trigger)


def ingested_edges(spark: SparkSession, edges_table: str) -> DataFrame:
    """line_id, position, src, dst, weight of every ingested triple."""
    return spark.read.parquet(edges_table).select("line_id", "position", "src", "dst", "weight")


# --- out-degrees -----------------------------------------------------------


def out_degree_partials(batch: DataFrame) -> DataFrame:
    return endpoint_rows(batch).groupBy("id").agg(F.sum("as_src").cast("long").alias("out_degree"))


def maintain_out_degrees(spark: SparkSession, links_path: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, links_path, checkpoint, _batch_writer(table, out_degree_partials), max_files_per_trigger)


def merge_out_degrees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.sum("out_degree").cast("long").alias("out_degree"))


def out_degree_table(spark: SparkSession, table: str) -> DataFrame:
    """id, out_degree merged over all batches."""
    return merge_out_degrees(_read(spark, table))


# --- first and last sighting ------------------------------------------------


def sighting_partials(batch: DataFrame) -> DataFrame:
    ends = batch.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"), "observed_at")
    return ends.groupBy("id").agg(
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("edges"),
    )


def maintain_sightings(spark: SparkSession, links_path: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, links_path, checkpoint, _batch_writer(table, sighting_partials), max_files_per_trigger)


def merge_sightings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("edges").cast("long").alias("edges"),
    )


def sighting_table(spark: SparkSession, table: str) -> DataFrame:
    """id, first_seen, last_seen, edges merged over all batches (late rows lower first_seen)."""
    return merge_sightings(_read(spark, table))


# --- weighted adjacency ------------------------------------------------------


def adjacency_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy(F.col("src").alias("id")).agg(F.collect_list(F.struct("dst", "weight")).alias("neighbors"))


def maintain_adjacency(spark: SparkSession, links_path: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, links_path, checkpoint, _batch_writer(table, adjacency_partials), max_files_per_trigger)


def merge_adjacency(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))


def adjacency_table(spark: SparkSession, table: str) -> DataFrame:
    """id, neighbors: every batch's entries of a source merged and sorted by (dst, weight)."""
    return merge_adjacency(_read(spark, table))


# --- hourly activity -----------------------------------------------------------


def hourly_partials(batch: DataFrame) -> DataFrame:
    timed = batch.where(F.col("observed_at").isNotNull())
    return timed.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("observed_at") / 3600) * 3600).alias("window_start"), "src").agg(
        F.count(F.lit(1)).cast("long").alias("edges"),
        F.sum("weight").cast("long").alias("total_weight"),
    )


def maintain_hourly_counts(spark: SparkSession, links_path: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, links_path, checkpoint, _batch_writer(table, hourly_partials), max_files_per_trigger)


def merge_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "src").agg(
        F.sum("edges").cast("long").alias("edges"), F.sum("total_weight").cast("long").alias("total_weight")
    )


def hourly_table(spark: SparkSession, table: str, finished_before=None) -> DataFrame:
    """window_start, edges, sources, total_weight per UTC hour.

    Late rows land in their own hour whenever they arrive, since every batch
    partial is keyed by (hour, source). ``finished_before`` (a timestamp)
    keeps only hours that end at or before it, e.g. the stream's watermark.
    """
    merged = merge_hourly(_read(spark, table))
    hours = merged.groupBy("window_start").agg(
        F.sum("edges").cast("long").alias("edges"),
        F.count(F.lit(1)).cast("long").alias("sources"),
        F.sum("total_weight").cast("long").alias("total_weight"),
    )
    if finished_before is not None:
        hours = hours.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(finished_before))
    return hours


# --- edge changes --------------------------------------------------------------


def merge_changes(rows: DataFrame) -> DataFrame:
    """The latest change of each (src, dst) pair, whenever it arrived."""
    return rows.groupBy("src", "dst").agg(F.max("change").alias("change"))


def change_partials(batch: DataFrame) -> DataFrame:
    return merge_changes(batch.select("src", "dst", F.struct("change_id", "weight").alias("change")))


def maintain_changes(spark: SparkSession, changes_path: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    run_stream(spark, changes_path, checkpoint, _batch_writer(table, change_partials), max_files_per_trigger)


def changed_edges(spark: SparkSession, edges: DataFrame, table: str) -> DataFrame:
    """src, dst, weight: ``edges`` with the changes of ``table`` applied.

    All edges of a changed pair give way to one of its latest weight, or to none
    if that is NULL. Deletions stay in the table, so an older change that
    arrives late never undoes them.
    """
    latest = merge_changes(_read(spark, table))
    kept = edges.join(latest, ["src", "dst"], "left_anti").select("src", "dst", "weight")
    return kept.unionByName(latest.where("change.weight is not null").select("src", "dst", "change.weight"))
