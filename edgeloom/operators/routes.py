"""Operators built on converged shortest-path state.

* hop counts (every edge costs 1), nearest of several sources, and costs to a
  target over the reversed graph all reuse the round loop of
  :mod:`edgeloom.operators.paths`;
* full routes are spelled out by pointer doubling: each row jumps to its
  ancestor's ancestor and prepends the ancestor's segment, so a route of
  length L needs about log2(L) joins instead of L;
* a certificate joins the distances back to every edge and lists any edge
  that proves them wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import vertex_count
from edgeloom.operators.paths import PathRun, run_rounds, source_state
from edgeloom.session import cut_lineage, spread


def _vertex_total(edges: DataFrame):
    def count() -> int:
        return int(vertex_count(edges).first()["n"])

    return count


def converged_paths(spark: SparkSession, edges: DataFrame, source: int | None, **kw) -> PathRun:
    """Shortest paths from ``source`` until no row changes; fails on a negative cycle."""
    return run_rounds(spark, edges, source_state(edges, source), fail_round=_vertex_total(edges), from_source=True, **kw)


def hop_distances(spark: SparkSession, edges: DataFrame, source: int) -> DataFrame:
    """Fewest edges from ``source`` to each reached vertex, ignoring weights: id, hops, prev.

    With every edge costing 1 the least (distance, hops, prev) is the least
    (hops, prev), so prev is the smallest vertex one hop closer.
    """
    unit = edges.select("src", "dst", F.lit(1).cast("long").alias("weight"))
    run = run_rounds(spark, unit, source_state(unit, source))
    return run.state.select("id", "hops", "prev")


def nearest_hub_distances(spark: SparkSession, edges: DataFrame, hubs: list[int]) -> DataFrame:
    """Distance from the nearest of ``hubs`` to every reached vertex: id, distance, prev, hub.

    All hubs that have an out-edge start together at distance 0; each vertex
    keeps the least (distance, hops, prev) and the hub of that row.
    """
    starts = (
        edges.where(F.col("src").isin([int(h) for h in hubs]))
        .select(F.col("src").alias("id"))
        .distinct()
        .select(
            "id",
            F.lit(0).cast("long").alias("distance"),
            F.lit(0).alias("hops"),
            F.col("id").alias("prev"),
            F.col("id").alias("hub"),
        )
    )
    run = run_rounds(spark, edges, starts, fail_round=_vertex_total(edges), payload=("hub",))
    return run.state.select("id", "distance", "prev", "hub")


def reverse_shortest_paths(spark: SparkSession, edges: DataFrame, target: int) -> DataFrame:
    """Cheapest walk cost from every vertex to ``target``, with the next vertex: id, distance, next."""
    reversed_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    run = run_rounds(
        spark, reversed_edges, source_state(reversed_edges, target), fail_round=_vertex_total(reversed_edges)
    )
    return run.state.select("id", "distance", F.col("prev").alias("next"))


def shortest_path_routes(state: DataFrame, source: int) -> DataFrame:
    """Full route from ``source`` for every reached vertex: id, hops, route.

    ``state`` is converged path state (id, hops, prev). Each row starts with
    its predecessor as ancestor and itself as segment; every doubling step
    joins unfinished rows to their ancestor's row, prepends its segment and
    jumps to its ancestor. A row is finished once its ancestor is the source.
    A vertex that is the predecessor of many others is a hot key on one side;
    both sides are shuffled, so adaptive execution splits it.
    """
    src = F.lit(source).cast("long")
    rows = state.select(
        "id",
        "hops",
        F.when(F.col("id") == src, F.lit(None).cast("long")).otherwise(F.col("prev")).alias("anc"),
        F.array(F.col("id")).alias("seg"),
    )
    rows = cut_lineage(rows)
    while True:
        pending = rows.where(F.col("anc").isNotNull() & (F.col("anc") != src))
        if pending.limit(1).count() == 0:
            break
        ancestors = spread(
            rows.select(F.col("id").alias("a_id"), F.col("anc").alias("a_anc"), F.col("seg").alias("a_seg"))
        )
        stepped = pending.join(ancestors, pending["anc"] == ancestors["a_id"], "inner").select(
            "id", "hops", F.col("a_anc").alias("anc"), F.concat("a_seg", "seg").alias("seg")
        )
        done = rows.where(F.col("anc").isNull() | (F.col("anc") == src))
        rows = cut_lineage(done.unionByName(stepped))
    return rows.select(
        "id",
        "hops",
        F.when(F.col("id") == src, F.array(src)).otherwise(F.concat(F.array(src), F.col("seg"))).alias("route"),
    )


def path_certificate(edges: DataFrame, paths: DataFrame, source: int) -> DataFrame:
    """Edges proving ``paths`` (id, distance, prev) wrong: kind, src, dst.

    'loose': an edge u->v from a reached u with v unreached or
    d(v) > d(u) + w. 'bad_prev': a reached v other than the source with no
    edge prev(v)->v of weight d(v) - d(prev(v)). Correct distances give none.
    """
    u = spread(paths.select(F.col("id").alias("u"), F.col("distance").alias("du")))
    v = spread(paths.select(F.col("id").alias("v"), F.col("distance").alias("dv")))
    loose = (
        edges.join(u, edges["src"] == u["u"], "inner")
        .join(v, edges["dst"] == v["v"], "left_outer")
        .where(F.col("dv").isNull() | (F.col("dv") > F.col("du") + F.col("weight")))
        .select(F.lit("loose").alias("kind"), "src", "dst")
    )
    p = spread(paths.select(F.col("id").alias("p"), F.col("distance").alias("dp")))
    claims = (
        paths.where(F.col("id") != F.lit(source).cast("long"))
        .join(p, paths["prev"] == p["p"], "left_outer")
        .select(F.col("prev").alias("c_src"), F.col("id").alias("c_dst"), (F.col("distance") - F.col("dp")).alias("c_w"))
    )
    witnessed = claims.join(
        edges,
        (claims["c_src"] == edges["src"]) & (claims["c_dst"] == edges["dst"]) & (claims["c_w"] == edges["weight"]),
        "left_anti",
    )
    bad_prev = witnessed.select(F.lit("bad_prev").alias("kind"), F.col("c_src").alias("src"), F.col("c_dst").alias("dst"))
    return loose.unionByName(bad_prev)
