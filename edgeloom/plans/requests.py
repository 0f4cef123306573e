"""Route requests: validate them, then answer all of them in one batched run.

Requests without a bound share what the search of the best connected source
finds. A request bounded by k hops is answered by the state after exactly k
rounds, which is the same for every search from that source, so each source
with such requests runs one search up to its largest bound, all side by side.
After each round that some request names as its bound, the states of the
sources asking for it are saved as that bound's answer; a search that settled
earlier answers every later bound with its final state. Repeated requests
share a search but each keeps its own answer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import vertex_count
from edgeloom.operators.paths import BROADCAST_ROWS, run_rounds
from edgeloom.operators.searches import search_side_by_side
from edgeloom.session import work_dir


def validate_requests(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """request_id, status, reason — first matching reason wins.

    missing_source / negative_hops are 'rejected'; unknown_source (not an
    endpoint of any edge) and dangling_source (no out-edge) are 'empty';
    everything else is 'ok' with a NULL reason.
    """
    wanted = requests.select(F.col("source").alias("s")).where(F.col("s").isNotNull()).distinct()
    as_src = edges.join(wanted, edges["src"] == wanted["s"], "left_semi").select(
        F.col("src").alias("s"), F.lit(True).alias("is_src")
    ).distinct()
    as_dst = edges.join(wanted, edges["dst"] == wanted["s"], "left_semi").select(
        F.col("dst").alias("s"), F.lit(True).alias("is_dst")
    ).distinct()
    flagged = (
        requests.join(as_src, requests["source"] == as_src["s"], "left_outer")
        .drop("s")
        .join(as_dst, requests["source"] == as_dst["s"], "left_outer")
        .drop("s")
    )
    reason = (
        F.when(F.col("source").isNull(), F.lit("missing_source"))
        .when(F.col("max_hops") < 0, F.lit("negative_hops"))
        .when(F.col("is_src").isNull() & F.col("is_dst").isNull(), F.lit("unknown_source"))
        .when(F.col("is_src").isNull(), F.lit("dangling_source"))
    )
    status = (
        F.when(reason.isin("missing_source", "negative_hops"), F.lit("rejected"))
        .when(reason.isNotNull(), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return flagged.select("request_id", status.alias("status"), reason.alias("reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that can run: a source, and no negative hop limit."""
    return requests.where(F.col("source").isNotNull() & (F.col("max_hops").isNull() | (F.col("max_hops") >= 0)))


def request_paths(spark: SparkSession, requests: DataFrame, edges: DataFrame,
                  snapshot_folder: str | None = None) -> DataFrame:
    """request_id, id, distance, prev for every valid request and each vertex it reaches.

    ``snapshot_folder`` (default: a new folder below the checkpoint folder)
    receives the per-bound answers written during the run.
    """
    valid = valid_requests(requests).select("request_id", "source", "max_hops")
    edges = edges.select("src", "dst", "weight")
    folder = snapshot_folder or work_dir(spark, "request-bounds")
    bounded = valid.where(F.col("max_hops").isNotNull())
    asked = bounded.select(F.col("source").alias("run_source"), F.col("max_hops").alias("k")).distinct().persist()
    bounds = {int(r["k"]) for r in asked.select("k").distinct().collect()}

    def write(answers: DataFrame) -> None:
        answers.select("run_source", "k", "id", "distance", "prev").write.mode("append").parquet(folder)

    def save(round_no: int, state: DataFrame) -> None:
        if round_no in bounds:
            asking = asked.where(F.col("k") == round_no)
            # sent to the states, which are far larger and have few sources to spread them by
            write(state.join(F.broadcast(asking) if asking.count() <= BROADCAST_ROWS else asking, "run_source"))

    def save_pivot(round_no: int, pivot: int, state: DataFrame) -> None:
        # a join on the one source would pair each part of the state with each part of the requests
        if round_no in bounds and not asked.where((F.col("k") == round_no) & (F.col("run_source") == pivot)).isEmpty():
            write(state.select(F.lit(pivot).cast("long").alias("run_source"), F.lit(round_no).alias("k"), "id", "distance", "prev"))

    def count_vertices() -> int:
        return int(vertex_count(edges).first()["n"])

    endless = valid.where(F.col("max_hops").isNull()).select("source").distinct()
    found = search_side_by_side(spark, edges, endless, fail_round=count_vertices, on_round=save_pivot)
    # the pivot's own search has passed its bounds
    is_pivot = F.col("source").eqNullSafe(F.lit(found.pivot).cast("long"))
    searches = bounded.where(~is_pivot).groupBy(F.col("source").alias("run_source")).agg(F.max("max_hops").cast("int").alias("run_bound"))
    with_edges = edges.select("src").distinct()
    start = lambda named: named.join(with_edges, F.col("run_source") == F.col("src"), "left_semi").select(
        "*", F.col("run_source").alias("id"), F.lit(0).cast("long").alias("distance"), F.lit(0).alias("hops"), F.col("run_source").alias("prev"))
    run = run_rounds(spark, edges, start(searches), keys=("run_source", "run_bound"), bound="run_bound", on_round=save)

    snapshot_schema = "run_source long, k int, id long, distance long, prev long"
    saved = spark.read.schema(snapshot_schema).parquet(folder) if _exists(spark, folder) else spark.createDataFrame([], snapshot_schema)
    by_bound = saved.unionByName(start(asked.where("k = 0")).select("run_source", F.col("k").cast("int").alias("k"), "id", "distance", "prev"))
    same = (F.col("source") == F.col("run_source")) & (F.col("max_hops") == F.col("k"))
    from_snapshots = valid.join(by_bound, same).select("request_id", "id", "distance", "prev")
    # searches without a bound, and those that had settled before it
    others = valid.join(by_bound.select("run_source", "k").distinct(), same, "left_anti")
    by_source = lambda asking, rows: asking.join(rows, "source").select("request_id", "id", "distance", "prev")
    settled = by_source(others.where(F.col("max_hops").isNotNull() & ~is_pivot), run.state.withColumnRenamed("run_source", "source"))
    return from_snapshots.unionByName(settled).unionByName(by_source(others.where(F.col("max_hops").isNull() | is_pivot), found.rows))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def request_summary(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per valid request: reached, total_distance (0 if none), max_distance, farthest (least id on ties)."""
    per = answers.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("reached"),
        F.sum("distance").cast("long").alias("total_distance"),
        F.max("distance").cast("long").alias("max_distance"),
        F.min(F.struct((-F.col("distance")).alias("nd"), F.col("id").alias("id")))["id"].alias("farthest"),
    )
    return valid_requests(requests).select("request_id").join(per, "request_id", "left_outer").select(
        "request_id",
        F.coalesce("reached", F.lit(0)).cast("long").alias("reached"),
        F.coalesce("total_distance", F.lit(0)).cast("long").alias("total_distance"),
        "max_distance",
        "farthest",
    )
