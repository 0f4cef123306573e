"""Searches from many sources that share what one of them found.

A walk from a source to the best connected source, the pivot, and then along
the pivot's cheapest paths leads to all that the pivot reaches. No edge can
improve these walks by itself, since none improves the pivot's paths. So each
other source only sends offers of its own, and only vertices for which it has a
better way than through the pivot are stored and send offers in turn. In a
graph with a well connected pivot these are few; in any other the searches
still end with the same rows, after as much work as alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.edges import layout_edges, pinned_plan
from edgeloom.operators.paths import LONG_RUN, run_rounds, source_state
from edgeloom.session import stored

#: Stands for the pivot's own predecessor in another search, which only that search can find.
NOT_FOUND = 9_223_372_036_854_775_807


@dataclass
class SharedPaths:
    """The pivot's paths (``id``, ``distance``, ``hops``, ``prev``) and, per source, a walk to the pivot (``source``, ``far``, ``steps``)."""

    pivot: int
    paths: DataFrame
    walks: DataFrame

    def through_pivot(self, found: str, prev: Column) -> Column:
        """The row that a source has by way of the pivot, or NULL without a walk or a path."""
        row = F.struct((F.col(f"{found}.distance") + F.col("far")).alias("distance"), (F.col(f"{found}.hops") + F.col("steps")).alias("hops"), prev.alias("prev"))
        return F.when(F.col(found).isNotNull() & F.col("far").isNotNull(), row)

    def better(self, offers: DataFrame, method: str) -> DataFrame:
        """The ``offers`` (``source``, ``id``, ``best``) that are less than the way through the pivot, which is added as ``shared``."""
        beside = offers.join(F.broadcast(self.walks), "source", "left").hint(method).join(self.paths.select("id", F.col("distance").alias("to"), F.col("hops").alias("edges"), F.col("prev").alias("last")), "id", "left")
        beside = beside.withColumn("found", F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("distance"), F.col("edges").alias("hops"), F.col("last").alias("prev"))))
        prev = F.when(F.col("id") == self.pivot, F.lit(NOT_FOUND)).otherwise(F.col("found.prev"))
        less = beside.select("source", "id", "best", self.through_pivot("found", prev).alias("shared")).where("shared IS NULL OR best < shared")
        # there is one offer a vertex already, but only a grouping tells Spark, whose size estimates otherwise double their digits each round
        return less.groupBy("source", "id").agg(F.min("best").alias("best"), F.min("shared").alias("shared"))


@dataclass
class Searches:
    """The ``rows`` of all searches (``source``, ``id``, ``distance``, ``hops``, ``prev``), the sources (``source``) that still found
    better paths in the last round allowed, and the pivot."""

    rows: DataFrame
    unsettled: DataFrame
    pivot: int | None


def search_side_by_side(
    spark: SparkSession,
    edges: DataFrame,
    sources: DataFrame,
    *,
    max_rounds: int | None = None,
    fail_round: Callable[[], int] | None = None,
    on_round: Callable[[int, int, DataFrame], None] | None = None,
) -> Searches:
    """Search from each of the ``sources`` (``source``) that has an out-edge, until nothing changes or for ``max_rounds``.

    Settled searches have the rows that each would have alone. ``on_round``
    receives the number of each round, the pivot and the state of its search.
    """
    edges = edges.select("src", "dst", "weight")
    starts = stored(edges.join(sources.distinct(), F.col("src") == F.col("source")).groupBy("source").agg(F.count("*").alias("edges")), "sources")
    first = starts.orderBy(F.desc("edges"), "source").first()
    if first is None:
        return Searches(spark.createDataFrame([], "source long, id long, distance long, hops int, prev long"), starts.select("source"), None)
    pivot = first["source"]
    named = lambda rows: rows.select(F.lit(pivot).cast("long").alias("source"), "id", "distance", "hops", "prev")
    report = on_round and (lambda round_no, state: on_round(round_no, pivot, state))
    others = starts.where(F.col("source") != pivot).select("source")
    walks = None if others.isEmpty() else stored(_walks(spark, edges, starts.select("source"), pivot, max_rounds), "walks-to-pivot")
    with pinned_plan(spark):
        layout = layout_edges(spark, edges)
        try:
            run = run_rounds(spark, edges, source_state(edges, pivot), max_rounds=max_rounds, fail_round=fail_round, from_source=max_rounds is None, on_round=report, keep_unsettled=True, layout=layout)
            unsettled = named(run.unsettled).select("source").distinct()
            if walks is None:
                return Searches(named(run.state), unsettled, pivot)
            # every round of the other searches reads them
            paths = run.state.persist(StorageLevel.MEMORY_AND_DISK)
            shared = SharedPaths(pivot, paths, walks)
            # what the pivot's search had not offered yet when it was stopped is offered by every search
            own = others.select("source", F.col("source").alias("id"), F.lit(0).cast("long").alias("distance"), F.lit(0).alias("hops"), F.col("source").alias("prev"))
            pending = run.unsettled.select("id", F.struct("distance", "hops", "prev").alias("found")).crossJoin(F.broadcast(walks.where(F.col("source") != pivot)))
            pending = pending.select("source", "id", shared.through_pivot("found", F.col("found.prev")).alias("best")).where("best IS NOT NULL").select("source", "id", "best.*")
            rest = run_rounds(spark, edges, own.unionByName(pending), max_rounds=max_rounds, fail_round=fail_round, keys=("source",), shared=shared, keep_unsettled=True, layout=layout)
            paths.unpersist()
        finally:
            layout.release()

    better = rest.state.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("source", F.struct("distance", "hops", "prev")))).alias("better"))
    found = run.state.select("id", F.struct("distance", "hops", "prev").alias("found")).join(better, "id", "full").crossJoin(F.broadcast(walks))
    best = F.coalesce(F.col("better")[F.col("source")], shared.through_pivot("found", F.col("found.prev")))
    rows = found.select("source", "id", best.alias("best")).where("best IS NOT NULL").select("source", "id", "best.*")
    return Searches(rows, unsettled.union(rest.unsettled.select("source").distinct()), pivot)


def _walks(spark: SparkSession, edges: DataFrame, sources: DataFrame, pivot: int, max_rounds: int | None) -> DataFrame:
    """``sources`` with the length ``far`` and the ``steps`` of a walk to the pivot, NULL without one.

    Any walk will do, so the search may end early; the cheapest leaves the least to improve.
    """
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    found = run_rounds(spark, back, source_state(back, pivot), max_rounds=max_rounds or LONG_RUN, targets=sources.select(F.col("source").alias("id"))).state
    walks = sources.join(found.select(F.col("id").alias("source"), F.col("distance").alias("far"), F.col("hops").alias("steps")), "source", "left")
    own = lambda name: F.when(F.col("source") == pivot, 0).otherwise(F.col(name)).alias(name)
    return walks.select("source", own("far"), own("steps"))
