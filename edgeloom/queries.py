"""Named queries over a folder of tables, each a function of (spark, tables_dir).

The folder holds one Parquet table per name:

* ``links`` (src, dst, weight, observed_at) — the edge table, repeated rows,
  parallel edges and self-loops all being edges;
* ``link_changes`` (change_id, src, dst, weight) — later deletions and new weights;
* ``edge_lines`` (line_id, file, line_no, line) — raw lines of edge text files;
* ``path_snapshot`` / ``rank_snapshot`` — state saved by stopped runs;
* ``route_requests`` (request_id, requested_at, source, max_hops);
* ``launches`` (launch_id, submitted_at, program, args).

Hub 1 is the default source of path queries; PageRank runs ten undamped
rounds and thresholds at 1.5 / N. Queries that write (sinks, snapshots, jobs,
streams) use a fresh folder below the session's checkpoint folder and return
what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import arrivals, cohesion, components, cycles, graph, paths, rank, reach, routes, sketches
from edgeloom.plans import  maintenance, requests, snapshots
from edgeloom.session import sized_shuffles, stored, work_dir
from edgeloom.sources import results
from edgeloom.sources.results import PATH_STATE, RANK_STATE
from edgeloom.streaming import tables as streams

SOURCE = 1
HUBS = list(range(1, 17))
BOUNDED_HOPS = 3
RANK_ROUNDS = 10
THRESHOLD_MULTIPLE = 1.5


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table projected to src, dst, weight (a pruned Parquet scan)."""
    return table(spark, tables_dir, "links").select("src", "dst", "weight")


def _unweighted(spark, tables_dir):
    return table(spark, tables_dir, "links").select("src", "dst")


# --- graph construction and profiling ----------------------------------------


def adjacency_query(spark, tables_dir):
    return graph.adjacency(_unweighted(spark, tables_dir))


def weighted_adjacency_query(spark, tables_dir):
    return graph.weighted_adjacency(links(spark, tables_dir))


def out_degrees_query(spark, tables_dir):
    return graph.out_degrees(_unweighted(spark, tables_dir))


def in_degrees_query(spark, tables_dir):
    return graph.in_degrees(_unweighted(spark, tables_dir))


def vertices_query(spark, tables_dir):
    return graph.vertices(_unweighted(spark, tables_dir))


def dangling_vertices_query(spark, tables_dir):
    return graph.dangling_vertices(_unweighted(spark, tables_dir))


def vertex_count_query(spark, tables_dir):
    return graph.vertex_count(_unweighted(spark, tables_dir))


def root_vertices_query(spark, tables_dir):
    return graph.root_vertices(_unweighted(spark, tables_dir))


def graph_profile_query(spark, tables_dir):
    return graph.graph_profile(table(spark, tables_dir, "links"))


def parallel_edges_query(spark, tables_dir):
    return graph.parallel_edges(links(spark, tables_dir))


def out_degree_distribution_query(spark, tables_dir):
    return graph.out_degree_distribution(_unweighted(spark, tables_dir))


def top_out_degree_query(spark, tables_dir):
    return graph.top_out_degree(_unweighted(spark, tables_dir), 20)


def edge_growth_by_day_query(spark, tables_dir):
    """Edges and newly seen vertices per UTC day, to size daily incremental runs."""
    return graph.edge_growth_by_day(table(spark, tables_dir, "links"))


def connected_components_query(spark, tables_dir):
    """The part of the graph that each vertex belongs to, whatever the direction of edges."""
    return components.connected_components(_unweighted(spark, tables_dir))


def strong_components_query(spark, tables_dir):
    """The vertices that can all reach each other, to see where routes lead back."""
    return cohesion.strong_components(spark, _unweighted(spark, tables_dir))


def rank_cycles_query(spark, tables_dir):
    """The parts where undamped rank ends up, and after how many rounds it may repeat there."""
    return cohesion.rank_cycles(spark, _unweighted(spark, tables_dir))


def triangle_counts_query(spark, tables_dir):
    """How many triangles hold each vertex, to tell closely knit ones from those with many links only."""
    return cohesion.triangle_counts(_unweighted(spark, tables_dir))


def earliest_arrivals_query(spark, tables_dir):
    """When something from hub 1 can first have come to each vertex."""
    return arrivals.earliest_arrivals(spark, table(spark, tables_dir, "links"), SOURCE)


def approx_vertex_count_query(spark, tables_dir):
    return sketches.approx_vertex_count(_unweighted(spark, tables_dir))


def approx_out_degree_quantiles_query(spark, tables_dir):
    return sketches.approx_out_degree_quantiles(graph.out_degrees(_unweighted(spark, tables_dir)))


def approx_in_degree_heavy_hitters_query(spark, tables_dir):
    return sketches.approx_in_degree_heavy_hitters(_unweighted(spark, tables_dir), 0.001)


# --- edge text ----------------------------------------------------------------


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "edge_lines")


# --- shortest paths -------------------------------------------------------------


def _after_rounds(spark, edges, k):
    return paths.shortest_paths(spark, edges, SOURCE, k).state


def init_distances_query(spark, tables_dir):
    return paths.init_distances(links(spark, tables_dir), SOURCE)


def relax_edges_query(spark, tables_dir):
    edges = links(spark, tables_dir)
    state = _after_rounds(spark, edges, 2)
    with sized_shuffles(edges):
        return stored(paths.relax_edges(state, edges), "offers")


def best_candidates_query(spark, tables_dir):
    edges = links(spark, tables_dir)
    state = _after_rounds(spark, edges, 2)
    with sized_shuffles(edges):
        return stored(paths.best_candidates(state, paths.relax_edges(state, edges)), "best-candidates")


def bounded_shortest_paths_query(spark, tables_dir):
    return paths.reachable(_after_rounds(spark, links(spark, tables_dir), BOUNDED_HOPS))


def shortest_paths_query(spark, tables_dir):
    return routes.converged_paths(spark, links(spark, tables_dir), SOURCE).state.select("id", "distance", "prev")


def hub_paths_job_query(spark, tables_dir):
    """Paths from every hub, each search converged within 45 rounds or reported as stopped."""
    return maintenance.hub_paths_job(spark, links(spark, tables_dir), HUBS, 45, work_dir(spark, "hub-paths"))


def incremental_shortest_paths_job_query(spark, tables_dir):
    """Converged paths from hub 1, saved and then brought up to date with the log of link changes."""
    edges = links(spark, tables_dir)
    saved = work_dir(spark, "paths-before")
    results.save_state(routes.converged_paths(spark, edges, SOURCE).state, saved)
    return maintenance.update_paths_job(spark, saved, edges, table(spark, tables_dir, "link_changes"), SOURCE, work_dir(spark, "paths-after"))


def path_progress_query(spark, tables_dir):
    run = routes.converged_paths(spark, links(spark, tables_dir), SOURCE)
    rows = [(p["round"], p["reached"], p["improved"]) for p in run.progress]
    return spark.createDataFrame(rows, "round int, reached long, improved long")


def bounded_paths_sweep_query(spark, tables_dir):
    """Reach and total distance after exactly k rounds, k = 1..10, from one 10-round run."""
    run = paths.shortest_paths(spark, links(spark, tables_dir), SOURCE, 10)
    rows = []
    last = {"reached": 0, "total_distance": 0}
    for k in range(1, 11):
        if k <= len(run.progress):
            last = run.progress[k - 1]
        rows.append((k, int(last["reached"]), int(last["total_distance"] or 0)))
    return spark.createDataFrame(rows, "max_hops int, reached long, total_distance long")


def reachable_query(spark, tables_dir):
    return paths.reachable(table(spark, tables_dir, "path_snapshot"))


def hop_distances_query(spark, tables_dir):
    return routes.hop_distances(spark, _unweighted(spark, tables_dir), SOURCE)


def nearest_hub_distances_query(spark, tables_dir):
    return routes.nearest_hub_distances(spark, links(spark, tables_dir), HUBS)


def reverse_shortest_paths_query(spark, tables_dir):
    return routes.reverse_shortest_paths(spark, links(spark, tables_dir), SOURCE)


def shortest_path_routes_query(spark, tables_dir):
    state = routes.converged_paths(spark, links(spark, tables_dir), SOURCE).state
    return routes.shortest_path_routes(state, SOURCE)


def path_certificate_query(spark, tables_dir):
    edges = links(spark, tables_dir)
    state = routes.converged_paths(spark, edges, SOURCE).state
    return routes.path_certificate(edges, state, SOURCE)


def route_load_query(spark, tables_dir):
    """How many shortest routes from hub 1 depend on each vertex."""
    return reach.route_load(routes.converged_paths(spark, links(spark, tables_dir), SOURCE).state, SOURCE)


def hub_reach_overlap_query(spark, tables_dir):
    """For each pair of hubs, how many vertices both reach within three hops."""
    return reach.reach_overlap(spark, _unweighted(spark, tables_dir), HUBS, BOUNDED_HOPS)


def order_by_id_query(spark, tables_dir):
    """Converged paths written in id order and read back in part-file order."""
    state = routes.converged_paths(spark, links(spark, tables_dir), SOURCE).state
    out = work_dir(spark, "ordered-paths")
    results.write_distances(state, out)
    return results.order_by_id(results.read_distances(spark, out).select("id", "distance", "prev"))


# --- PageRank ---------------------------------------------------------------------


def _ranks(spark, tables_dir, rounds=RANK_ROUNDS, trace=False):
    return rank.pagerank(spark, _unweighted(spark, tables_dir), rounds, trace=trace)


def init_ranks_query(spark, tables_dir):
    return rank.init_ranks(_unweighted(spark, tables_dir))


def rank_contributions_query(spark, tables_dir):
    edges = _unweighted(spark, tables_dir)
    state = rank.pagerank(spark, edges, 2).state
    with sized_shuffles(edges):
        return stored(rank.rank_contributions(state, edges), "shares")


def sum_contributions_query(spark, tables_dir):
    edges = _unweighted(spark, tables_dir)
    state = rank.pagerank(spark, edges, 2).state
    with sized_shuffles(edges):
        return stored(rank.sum_contributions(state, rank.rank_contributions(state, edges)), "next-ranks")


def pagerank_query(spark, tables_dir):
    return _ranks(spark, tables_dir).ranks


def top_ranked_vertices_query(spark, tables_dir):
    from pyspark.sql import Window

    top = _ranks(spark, tables_dir).ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(100)
    order = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "id", "rank")


def pagerank_progress_query(spark, tables_dir):
    run = _ranks(spark, tables_dir, trace=True)
    rows = [
        (p["round"], float(p["total"]), float(p["dangling"]) / float(p["total"]) if p["total"] else None,
         float(p["l1_change"]), float(p["max_rank"]))
        for p in run.progress
    ]
    return spark.createDataFrame(rows, "round int, total double, dangling_share double, l1_change double, max_rank double")


def rank_threshold_counts_query(spark, tables_dir):
    multiples = [0.0, 0.5, 1.0, 1.5, 2.0, 5.0, 10.0, 100.0]
    ranks = _ranks(spark, tables_dir).ranks
    n = ranks.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = ranks.agg(*[F.count_if(F.col("rank") > F.lit(m) / n).cast("long").alias(f"m{i}") for i, m in enumerate(multiples)])
    pairs = F.array(*[F.struct(F.lit(m).alias("multiple"), F.col(f"m{i}").alias("vertices")) for i, m in enumerate(multiples)])
    return counts.select(F.explode(pairs).alias("p")).select("p.multiple", "p.vertices")


# --- sinks and snapshots ------------------------------------------------------------


def write_distances_query(spark, tables_dir):
    state = _after_rounds(spark, links(spark, tables_dir), BOUNDED_HOPS)
    out = work_dir(spark, "distances")
    results.write_distances(paths.reachable(state), out)
    return results.read_distances(spark, out)


def write_ranks_query(spark, tables_dir):
    out = work_dir(spark, "ranks")
    results.write_ranks(_ranks(spark, tables_dir).ranks, out)
    return results.read_ranks(spark, out)


def path_state_snapshot_query(spark, tables_dir):
    state = _after_rounds(spark, links(spark, tables_dir), 2)
    out = work_dir(spark, "path-state")
    results.save_state(state, out, PATH_STATE)
    return results.load_state(spark, out, PATH_STATE)


def rank_state_snapshot_query(spark, tables_dir):
    state = _ranks(spark, tables_dir, rounds=2).state
    out = work_dir(spark, "rank-state")
    results.save_state(state, out, RANK_STATE)
    return results.load_state(spark, out, RANK_STATE)


def clean_path_snapshot_query(spark, tables_dir):
    return snapshots.clean_path_snapshot(table(spark, tables_dir, "path_snapshot"))


def rank_snapshot_check_query(spark, tables_dir):
    return snapshots.rank_snapshot_check(table(spark, tables_dir, "rank_snapshot"), _unweighted(spark, tables_dir))


def resume_shortest_paths_query(spark, tables_dir):
    run = snapshots.resume_shortest_paths(
        spark, table(spark, tables_dir, "path_snapshot"), links(spark, tables_dir), work_dir(spark, "resumed-paths")
    )
    return run.state.select("id", "distance", "hops", "prev")


def resume_pagerank_query(spark, tables_dir):
    run = snapshots.resume_pagerank(
        spark, table(spark, tables_dir, "rank_snapshot"), _unweighted(spark, tables_dir), 5,
        work_dir(spark, "resumed-ranks"),
    )
    return run.ranks


# --- whole jobs ---------------------------------------------------------------------------


# --- requests, launches, reports ------------------------------------------------------------


def route_request_validation_query(spark, tables_dir):
    return requests.validate_requests(table(spark, tables_dir, "route_requests"), _unweighted(spark, tables_dir))


def route_request_paths_query(spark, tables_dir):
    reqs = table(spark, tables_dir, "route_requests")
    edges = links(spark, tables_dir)
    out = work_dir(spark, "rejected-requests")
    verdicts = requests.validate_requests(reqs, edges)
    verdicts.where(F.col("status") == "rejected").write.parquet(out)
    return requests.request_paths(spark, reqs, edges)


def request_path_summary_query(spark, tables_dir):
    reqs = table(spark, tables_dir, "route_requests")
    return requests.request_summary(reqs, requests.request_paths(spark, reqs, links(spark, tables_dir)))


def vertex_report_query(spark, tables_dir):
    edges = links(spark, tables_dir)
    degrees = graph.vertex_degrees(edges)
    dist = routes.converged_paths(spark, edges, SOURCE).state.select("id", "distance")
    ranks = rank.pagerank(spark, edges.select("src", "dst"), RANK_ROUNDS).ranks
    return degrees.join(dist, "id", "left_outer").join(ranks, "id", "left_outer").select(
        "id", "out_degree", "in_degree", "distance", "rank"
    )


# --- streams -----------------------------------------------------------------------------------


def stream_edge_ingest_query(spark, tables_dir):
    base = work_dir(spark, "ingest")
    streams.ingest_edges(spark, table_path(tables_dir, "edge_lines"), f"{base}/edges", f"{base}/quarantine",
                         f"{base}/checkpoint")
    return streams.ingested_edges(spark, f"{base}/edges")


def stream_out_degrees_query(spark, tables_dir):
    base = work_dir(spark, "out-degrees")
    streams.maintain_out_degrees(spark, table_path(tables_dir, "links"), f"{base}/table", f"{base}/checkpoint")
    return streams.out_degree_table(spark, f"{base}/table")


def stream_vertex_first_seen_query(spark, tables_dir):
    base = work_dir(spark, "sightings")
    streams.maintain_sightings(spark, table_path(tables_dir, "links"), f"{base}/table", f"{base}/checkpoint")
    return streams.sighting_table(spark, f"{base}/table")


def stream_adjacency_upsert_query(spark, tables_dir):
    base = work_dir(spark, "adjacency")
    streams.maintain_adjacency(spark, table_path(tables_dir, "links"), f"{base}/table", f"{base}/checkpoint")
    return streams.adjacency_table(spark, f"{base}/table")


def stream_hourly_edge_counts_query(spark, tables_dir):
    base = work_dir(spark, "hourly")
    streams.maintain_hourly_counts(spark, table_path(tables_dir, "links"), f"{base}/table", f"{base}/checkpoint")
    return streams.hourly_table(spark, f"{base}/table")


def stream_link_changes_query(spark, tables_dir):
    """The current edges after a stream of deletions and new weights, written as a table and read back."""
    base = work_dir(spark, "link-changes")
    streams.maintain_changes(spark, table_path(tables_dir, "link_changes"), f"{base}/table", f"{base}/checkpoint")
    return stored(streams.changed_edges(spark, links(spark, tables_dir), f"{base}/table"), "current-edges")
