"""How the vertices that several sources reach overlap, and how many routes pass through each vertex."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.session import sized_shuffles, stored

#: Sources whose marks fit one 64-bit number.
MOST_SOURCES = 63


def reached_by(edges: DataFrame, sources: list[int], hops: int) -> DataFrame:
    """(``id``, ``marks``) for each vertex within ``hops`` edges of a source; bit i of ``marks`` stands for source i.

    All searches run at once: a round combines the marks that arrive at a vertex
    with a bitwise or, before and after the shuffle. A source without an
    out-edge reaches nothing, not even itself.
    """
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"at most {MOST_SOURCES} sources can be searched at once")
    mark = F.lit(0).cast("long")
    for i, source in enumerate(sources):
        mark = F.when(F.col("src") == source, F.lit(1 << i).cast("long")).otherwise(mark)
    with sized_shuffles(edges):
        state = stored(edges.where(F.col("src").isin(sources)).select(F.col("src").alias("id"), mark.alias("marks")).distinct(), "reached")
        for _ in range(hops):
            arrived = state.join(edges.select("src", "dst"), F.col("id") == F.col("src")).select(F.col("dst").alias("id"), "marks")
            state = stored(state.union(arrived).groupBy("id").agg(F.bit_or("marks").alias("marks")), "reached")
    return state


def reach_overlap(spark: SparkSession, edges: DataFrame, sources: list[int], hops: int) -> DataFrame:
    """(``hub_a``, ``hub_b``, ``shared``) for each pair of ``sources``: the vertices that both reach within ``hops`` edges.

    Vertices are first counted by the set of sources that reach them, so pairs
    are only spelled out once for each such set.
    """
    counts = reached_by(edges, sources, hops).groupBy("marks").agg(F.count("*").alias("n"))
    present = F.array_compact(F.array(*[F.when(F.col("marks").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.lit(s).cast("long")) for i, s in enumerate(sources)]))
    shared = (
        counts.select("n", present.alias("hubs")).select("n", "hubs", F.explode("hubs").alias("hub_a"))
        .select("n", "hub_a", F.explode("hubs").alias("hub_b")).where("hub_a < hub_b")
        .groupBy("hub_a", "hub_b").agg(F.sum("n").alias("shared"))
    )
    pairs = spark.createDataFrame(list(combinations(sorted(sources), 2)), "hub_a long, hub_b long")
    return pairs.join(shared, ["hub_a", "hub_b"], "left").select("hub_a", "hub_b", F.coalesce("shared", F.lit(0).cast("long")).alias("shared"))


def route_load(state: DataFrame, source: int) -> DataFrame:
    """(``id``, ``routes``): how many routes from ``source`` pass through each vertex of converged path state (``id``, ``prev``).

    Each vertex counts the routes that end less than 2, 4, 8, ... steps behind
    it: a step adds the counts of the vertices whose ancestor it is, then every
    vertex jumps to its ancestor's ancestor. So routes of L edges take about
    log2(L) steps and are never spelled out.
    """
    ancestor = F.when(F.col("id") != source, F.col("prev"))
    rows = stored(state.select("id", ancestor.alias("ancestor"), F.lit(1).cast("long").alias("routes")), "route-load")
    while rows.where("ancestor is not null").limit(1).count():
        behind = rows.where("ancestor is not null").groupBy(F.col("ancestor").alias("id")).agg(F.sum("routes").alias("behind"))
        jumps = rows.select(F.col("id").alias("ancestor"), F.col("ancestor").alias("next"))
        rows = stored(
            rows.join(behind, "id", "left").join(jumps, "ancestor", "left")
            .select("id", F.col("next").alias("ancestor"), (F.col("routes") + F.coalesce("behind", F.lit(0))).alias("routes")),
            "route-load",
        )
    return rows.select("id", "routes")
