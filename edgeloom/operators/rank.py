"""Undamped PageRank in synchronous rounds, dangling vertices keeping their rank.

With ``deg(u)`` the number of edge rows leaving ``u``, one round is

    r'(v) = sum over edge rows u->v of r(u) / deg(u)  +  (r(v) if deg(v) = 0)

Ranks start at 1/N. There is no damping or teleport: a vertex with no
out-edge keeps its own rank as if it had a self-loop, so total rank stays 1.
Weights are ignored; every parallel edge, repeated row and self-loop carries
a full share.

Each round joins the rank state (hash-partitioned on ``id``) to the cached
edges without a shuffle, sums shares per destination with a partial
aggregate, and folds the sums back into the co-partitioned state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.edges import layout_edges, pinned_plan
from edgeloom.operators.graph import vertex_degrees
from edgeloom.session import RoundStore, spread


def init_ranks(edges: DataFrame) -> DataFrame:
    """Every vertex at rank 1/N, with its dangling flag (never a source).

    N is a scalar subquery: Spark computes it in its own small job and folds
    the value into the projection, so no row is joined to anything.
    """
    degrees = vertex_degrees(edges)
    n = degrees.agg(F.count(F.lit(1)).cast("double")).scalar()
    return degrees.select(
        "id",
        (F.lit(1.0) / n).alias("rank"),
        (F.col("out_degree") == 0).alias("dangling"),
    )


def rank_contributions(state: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per edge row u->v: (id=v, rank=r(u)/deg(u)); dangling vertices send nothing."""
    deg = edges.groupBy(F.col("src").alias("sid")).agg(F.count(F.lit(1)).alias("deg"))
    senders = state.join(deg, state["id"] == deg["sid"], "inner").select(
        F.col("id").alias("sid2"), (F.col("rank") / F.col("deg")).alias("share")
    )
    return spread(senders).join(edges, F.col("sid2") == F.col("src"), "inner").select(
        F.col("dst").alias("id"), F.col("share").alias("rank")
    )


def sum_contributions(state: DataFrame, contributions: DataFrame) -> DataFrame:
    """Next state: shares received plus own rank when dangling; 0.0 when nothing arrives."""
    own = state.select(
        "id",
        F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0)).alias("part"),
        F.col("dangling").alias("flag"),
    )
    got = contributions.select("id", F.col("rank").alias("part"), F.lit(None).cast("boolean").alias("flag"))
    return (
        own.unionByName(got)
        .groupBy("id")
        .agg(F.sum("part").alias("rank"), F.max("flag").alias("dangling"))
        .where(F.col("dangling").isNotNull())
    )


def ranks_above(ranks: DataFrame, threshold) -> DataFrame:
    """Rows whose rank is strictly above ``threshold`` (a number or a Column)."""
    limit = threshold if hasattr(threshold, "alias") else F.lit(float(threshold))
    return ranks.where(F.col("rank") > limit).select("id", "rank")


class RankRun:
    """Outcome of a rank run: final state (id, rank, dangling) and per-round trace."""

    def __init__(self, state: DataFrame, progress: list[dict]):
        self.state = state
        self.progress = progress

    @property
    def ranks(self) -> DataFrame:
        return self.state.select("id", "rank")


def run_rank_rounds(
    spark: SparkSession,
    edges: DataFrame,
    start: DataFrame | None,
    rounds: int,
    *,
    hot_limit: int | None = None,
    trace: bool = False,
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> RankRun:
    """Run exactly ``rounds`` rounds from ``start`` (id, rank), or from 1/N when None.

    Vertices of ``start`` that have no out-edge in ``edges`` keep their rank;
    vertices of ``edges`` missing from ``start`` start at 0.0. With ``trace``
    each round also records total rank, the dangling share, the L1 change and
    the largest rank, all observed during the round's own checkpoint job.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    with pinned_plan(spark):
        layout = layout_edges(spark, edges, (), hot_limit=hot_limit, keep_degrees=True)
        store = RoundStore()
        try:
            none = F.lit(None).cast("double")
            rows = layout.degrees.select(F.col("src").alias("id"), F.col("out_degree").cast("long"), none.alias("rank"))
            rows = rows.unionByName(edges.select(F.col("dst").alias("id"), F.lit(0).cast("long").alias("out_degree"), none.alias("rank")))
            if start is not None:
                rows = rows.unionByName(start.select("id", F.lit(0).cast("long").alias("out_degree"), F.col("rank").cast("double")))
            # One row per vertex, combined before the only shuffle and hash-partitioned on id; the same job counts N.
            state, counted = store.keep(
                rows.groupBy("id").agg(F.max("out_degree").alias("out_degree"), F.max("rank").alias("rank"))
            )
            n = int(counted["rows"])
            initial = F.lit(1.0 / n) if (start is None and n) else F.coalesce(F.col("rank"), F.lit(0.0))
            # every round adds what it sends to these, so that vertices that receive nothing stay
            everyone = store.cache(state).select("id", "out_degree", F.lit(None).cast("double").alias("before"), F.lit(0.0).alias("got"))
            state = state.select("id", initial.alias("rank"), "out_degree")
            progress: list[dict] = []
            for round_no in range(1, rounds + 1):
                # a vertex without an out-edge meets no edge and sends its whole rank to itself
                ends = F.col("out_degree") == 0
                sent = layout.join_state(state, how="left").where(F.col("dst").isNotNull() | ends)
                share = F.when(ends, F.col("rank")).otherwise(F.col("rank") / F.col("out_degree"))
                received = sent.select(F.coalesce("dst", "id").alias("to"), share.alias("got")).groupBy(F.col("to").alias("id")).agg(F.sum("got").alias("got"))
                own = state.select("id", "out_degree", F.col("rank").alias("before"), F.lit(0.0).alias("got")) if trace else everyone
                merged = (
                    own.unionByName(received, allowMissingColumns=True)
                    .groupBy("id")
                    .agg(
                        F.sum("got").alias("rank"),
                        F.max("out_degree").alias("out_degree"),
                        F.max("before").alias("before"),
                    )
                )
                metrics = [F.count(F.lit(1)).alias("vertices")]
                if trace:
                    metrics += [
                        F.sum("rank").alias("total"),
                        F.sum(F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
                        F.sum(F.abs(F.col("rank") - F.col("before"))).alias("l1_change"),
                        F.max("rank").alias("max_rank"),
                    ]
                state, values = store.keep(merged.select("id", "rank", "out_degree", "before"), metrics)
                state = state.select("id", "rank", "out_degree")
                progress.append({"round": round_no, **values})
                if on_round is not None:
                    on_round(round_no, _public(state))
            return RankRun(_public(state), progress)
        finally:
            store.release()
            layout.release()


def _public(state: DataFrame) -> DataFrame:
    return state.select("id", "rank", (F.col("out_degree") == 0).alias("dangling"))


def pagerank(spark: SparkSession, edges: DataFrame, iterations: int, *, hot_limit: int | None = None,
             trace: bool = False) -> RankRun:
    """Exactly ``iterations`` undamped rounds from 1/N; 0 returns the uniform ranks."""
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    return run_rank_rounds(spark, edges, None, iterations, hot_limit=hot_limit, trace=trace)
