"""Whole jobs that keep path results current: updating saved distances, and searches under a round limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import vertex_count
from edgeloom.operators.paths import run_rounds, source_state
from edgeloom.operators.pointers import climb
from edgeloom.operators.searches import search_side_by_side
from edgeloom.session import stored
from edgeloom.sources.results import load_state, save_state


def last_changes(changes: DataFrame) -> DataFrame:
    """(``src``, ``dst``, ``weight``) of each changed pair: the change with the largest id decides, NULL deletes."""
    last = F.max(F.struct("change_id", "weight")).alias("last")
    return changes.groupBy("src", "dst").agg(last).select("src", "dst", F.col("last.weight").alias("weight"))


def changed_edges(edges: DataFrame, last: DataFrame) -> DataFrame:
    """The edges after the changes: one edge, or none, takes the place of all rows of a changed pair."""
    kept = edges.select("src", "dst", "weight").join(last, ["src", "dst"], "left_anti")
    return kept.unionByName(last.where(F.col("weight").isNotNull()))


def lost_vertices(state: DataFrame, last: DataFrame) -> DataFrame:
    """(``id``) of the rows whose route uses a changed edge that no longer has its old cost."""
    tree = state.where("hops > 0").join(last.select(F.col("src").alias("prev"), F.col("dst").alias("id"), "weight"), ["prev", "id"])
    before = state.select(F.col("id").alias("prev"), F.col("distance").alias("before"))
    cut = tree.join(before, "prev").where(~F.col("weight").eqNullSafe(F.col("distance") - F.col("before"))).select("id", F.lit(True).alias("cut"))
    cut = stored(cut, "cut-routes")
    pointers = state.join(cut, "id", "left").select("id", F.when(F.col("cut").isNull() & (F.col("hops") > 0), F.col("prev")).alias("up"))
    return climb(pointers).join(cut.select(F.col("id").alias("top")), "top", "left_semi").select("id")


def update_paths(spark: SparkSession, state: DataFrame, edges: DataFrame, changes: DataFrame, source: int) -> DataFrame:
    """The converged state of ``source`` after ``changes``, from the one before them (``id``, ``distance``, ``hops``, ``prev``).

    Rows whose route was cut are taken out of the tree of routes with all that
    hang from them. The others still hold true routes, so only those that have
    an edge to a vertex without a row, or a changed edge, send offers at first.
    The rows equal those of a new run on the changed edges.
    """
    last = stored(last_changes(changes), "last-changes")
    after = stored(changed_edges(edges, last), "changed-edges")
    start = stored(source_state(after, source), "source")
    if start.isEmpty():
        return start
    kept = stored(state.select("id", "distance", "hops", "prev").join(lost_vertices(state, last), "id", "left_anti"), "kept-routes")
    if kept.isEmpty():
        kept = start
    open_ends = after.join(kept.select(F.col("id").alias("dst")), "dst", "left_anti").select(F.col("src").alias("id"))
    first = open_ends.union(last.where(F.col("weight").isNotNull()).select("src")).distinct()
    return run_rounds(spark, after, kept, first=first, fail_round=lambda: int(vertex_count(after).first()["n"])).state


def update_paths_job(spark: SparkSession, state_dir: str, edges: DataFrame, changes: DataFrame, source: int, outdir: str) -> DataFrame:
    """Bring the path state saved in ``state_dir`` up to date and save it in the new folder ``outdir``.

    ``outdir/state`` holds the new state and ``outdir/moved`` every vertex whose distance
    changed, appeared or vanished, with ``old_distance`` and ``new_distance``.
    Returns ``id``, ``distance`` and ``prev`` of all vertices that are reached now.
    """
    before = load_state(spark, state_dir).where(F.col("distance").isNotNull())
    save_state(update_paths(spark, before, edges, changes, source), f"{outdir}/state")
    after = load_state(spark, f"{outdir}/state")
    both = before.select("id", F.col("distance").alias("old_distance")).join(after.select("id", F.col("distance").alias("new_distance")), "id", "full")
    both.where(~F.col("old_distance").eqNullSafe(F.col("new_distance"))).write.parquet(f"{outdir}/moved")
    return after.select("id", "distance", "prev")


def hub_paths_job(spark: SparkSession, edges: DataFrame, hubs: list[int], most_rounds: int, outdir: str) -> DataFrame:
    """Search from every hub that has an out-edge, side by side, for at most ``most_rounds`` rounds.

    A search has converged in the first round that changes nothing. One that
    hasn't by then, be it for a long path or a negative cycle, is ``stopped``. Distances of
    converged searches are written to ``outdir`` (``hub``, ``id``, ``distance``), none of stopped ones.
    Returns ``hub``, ``status``, ``rounds``, ``reached`` and ``max_distance``.
    """
    found = search_side_by_side(spark, edges, spark.createDataFrame([(hub,) for hub in hubs], "source long"), max_rounds=most_rounds)
    state = found.rows.withColumnRenamed("source", "hub")
    # a vertex is last changed in the round that equals its hops, so the largest number is the last round with a change
    summary = state.groupBy("hub").agg((F.max("hops") + 1).alias("rounds"), F.count("id").alias("reached"), F.max("distance").alias("max_distance"))
    late = found.unsettled.select(F.col("source").alias("hub"), F.lit(True).alias("late"))
    summary = stored(summary.join(late, "hub", "left"), "hub-searches")
    done = (F.col("rounds") <= most_rounds) & F.col("late").isNull()
    state.join(F.broadcast(summary.where(done).select("hub")), "hub", "left_semi").select("hub", "id", "distance").write.parquet(outdir)
    return summary.select("hub", F.when(done, "converged").otherwise("stopped").alias("status"), *[F.when(done, F.col(c)).alias(c) for c in ("rounds", "reached", "max_distance")])
