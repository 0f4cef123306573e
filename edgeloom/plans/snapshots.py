"""Saved run state: checks, clean-up and resuming a stopped run.

A saved path state may hold repeated rows and ids with two different rows
(a partial rewrite); a saved rank state may hold repeated rows and dangling
flags that no longer match the edges. Both are resolved to one row per id
before a run resumes, and the resumed run saves its state again after every
round, so a later stop can resume from the newest round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import endpoint_rows
from edgeloom.operators.paths import PathRun, run_rounds
from edgeloom.operators.rank import RankRun, run_rank_rounds
from edgeloom.sources.results import PATH_STATE, RANK_STATE, save_state


def clean_path_snapshot(snapshot: DataFrame) -> DataFrame:
    """One row per id: the least (distance, hops, prev) among rows with a distance, else NULLs."""
    best = F.min(
        F.when(
            F.col("distance").isNotNull(),
            F.struct(F.col("distance").alias("distance"), F.col("hops").alias("hops"), F.col("prev").alias("prev")),
        )
    )
    return snapshot.groupBy("id").agg(best.alias("b")).select(
        "id", F.col("b.distance").alias("distance"), F.col("b.hops").alias("hops"), F.col("b.prev").alias("prev")
    )


def rank_snapshot_check(snapshot: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, issue) for not_a_vertex, flag_mismatch and conflicting_rows; exact repeats are fine."""
    per_id = snapshot.groupBy("id").agg(
        F.count_distinct(F.struct("rank", "dangling")).alias("variants"),
        F.max(F.col("dangling").cast("int")).alias("any_true"),
        F.min(F.col("dangling").cast("int")).alias("any_false_is_0"),
    )
    vertex = endpoint_rows(edges).groupBy("id").agg(F.max("as_src").alias("is_src"))
    joined = per_id.join(vertex, "id", "left_outer")
    truth = F.col("is_src") == 0
    issues = F.array_compact(
        F.array(
            F.when(F.col("is_src").isNull(), F.lit("not_a_vertex")),
            F.when(
                F.col("is_src").isNotNull()
                & (
                    (truth & (F.col("any_false_is_0") == 0))
                    | (~truth & (F.col("any_true") == 1))
                ),
                F.lit("flag_mismatch"),
            ),
            F.when(F.col("variants") >= 2, F.lit("conflicting_rows")),
        )
    )
    return joined.select("id", F.explode(issues).alias("issue"))


def _saver(spark: SparkSession, folder: str | None, schema):
    if folder is None:
        return None

    def save(round_no: int, state: DataFrame) -> None:
        save_state(state, f"{folder.rstrip('/')}/round-{round_no:05d}", schema)

    return save


def resume_shortest_paths(spark: SparkSession, snapshot: DataFrame, edges: DataFrame,
                          save_folder: str | None = None) -> PathRun:
    """Continue a saved path state until no row changes, saving each round to ``save_folder``.

    Unreached rows are ignored and repeated ids resolved first. Fails when
    round N (distinct ids of graph and state) still changes a row.
    """
    start = clean_path_snapshot(snapshot).where(F.col("distance").isNotNull())

    def count_ids() -> int:
        ids = endpoint_rows(edges).select("id").union(snapshot.select("id")).distinct()
        return ids.count()

    return run_rounds(spark, edges, start, fail_round=count_ids, on_round=_saver(spark, save_folder, PATH_STATE))


def resume_pagerank(spark: SparkSession, snapshot: DataFrame, edges: DataFrame, rounds: int,
                    save_folder: str | None = None) -> RankRun:
    """Continue a saved rank state for ``rounds`` undamped rounds, saving each round.

    Exact repeated rows count once and an id with several rows starts from
    its largest rank; whether a vertex is dangling comes from the edges.
    """
    start = snapshot.select("id", "rank").distinct().groupBy("id").agg(F.max("rank").alias("rank"))
    return run_rank_rounds(spark, edges, start, rounds, on_round=_saver(spark, save_folder, RANK_STATE))
