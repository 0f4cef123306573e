import glob
import os

import pytest
from graphs import edges_of

from edgeloom.operators import graph, sketches
from edgeloom.plans import requests
from edgeloom.streaming import tables as streams

F1 = "1 2 7, 1 3 2, 3 2 3, 2 4 1, 3 4 9, 4 5 2, 6 1 4"


def test_route_requests(spark):
    edges = edges_of(spark, F1)
    reqs = spark.createDataFrame(
        [(1, 1, 1), (2, 1, None), (3, None, 2), (4, 1, -2), (5, 5, None), (6, 77, 3), (7, 1, 0), (8, 1, 1)],
        "request_id long, source long, max_hops int")
    verdicts = {r["request_id"]: (r["status"], r["reason"]) for r in requests.validate_requests(reqs, edges).collect()}
    assert verdicts == {1: ("ok", None), 2: ("ok", None), 3: ("rejected", "missing_source"),
                        4: ("rejected", "negative_hops"), 5: ("empty", "dangling_source"),
                        6: ("empty", "unknown_source"), 7: ("ok", None), 8: ("ok", None)}
    answers = requests.request_paths(spark, reqs, edges)
    got = {}
    for r in answers.collect():
        got.setdefault(r["request_id"], set()).add((r["id"], r["distance"], r["prev"]))
    assert got[1] == got[8] == {(1, 0, 1), (2, 7, 1), (3, 2, 1)}
    assert got[2] == {(1, 0, 1), (2, 5, 3), (3, 2, 1), (4, 6, 2), (5, 8, 4)}
    assert got[7] == {(1, 0, 1)}
    assert 5 not in got and 6 not in got
    summary = {r["request_id"]: tuple(r)[1:] for r in requests.request_summary(reqs, answers).collect()}
    assert summary[2] == (5, 21, 8, 5) and summary[5] == (0, 0, None, None)


def test_saving_a_bound_does_not_repeat_the_state(spark):
    edges = edges_of(spark, F1)
    reqs = spark.createDataFrame([(1, 1, 2), (2, 1, None), (3, 3, 2)], "request_id long, source long, max_hops int")
    context, group = spark.sparkContext, "saved-bounds"
    context.setJobGroup(group, "requests")
    try:
        answers = requests.request_paths(spark, reqs, edges)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    # 4 partitions for a search and 8 for the requests, which once made 32 tasks of 4
    assert 0 < max(s.numTasks for s in stages if s) < 32
    assert {(r["id"], r["distance"]) for r in answers.where("request_id = 1").collect()} == {(1, 0), (2, 5), (3, 2), (4, 8)}


def test_sketches_meet_their_bounds(spark):
    edges = spark.range(20000).selectExpr(
        "id % 997 as src", "case when id % 3 = 0 then 7 when id % 11 = 0 then 8 else id % 5003 end as dst")
    est = sketches.approx_vertex_count(edges).first()["n_estimate"]
    exact = graph.vertex_count(edges).first()["n"]
    assert abs(est - exact) <= 0.02 * exact
    hitters = {r["id"]: r["in_degree_estimate"] for r in sketches.approx_in_degree_heavy_hitters(edges, 0.01).collect()}
    truth = {r["id"]: r["in_degree"] for r in graph.in_degrees(edges).collect()}
    total = edges.count()
    assert {i for i, d in truth.items() if d >= 0.01 * total} <= set(hitters)
    assert all(truth[i] >= 0.005 * total and abs(hitters[i] - truth[i]) <= 0.005 * total for i in hitters)
    quantiles = {r["q"]: r["out_degree"] for r in sketches.approx_out_degree_quantiles(graph.out_degrees(edges)).collect()}
    assert set(quantiles) == {0.5, 0.9, 0.99, 0.999}


def _split_links(spark, scratch, rows, parts):
    folder = os.path.join(scratch, "incoming")
    df = spark.createDataFrame(rows, "src long, dst long, weight long, observed_at timestamp")
    df.repartition(parts).write.parquet(folder)
    return folder, df


def test_stream_tables_match_batch_and_survive_restart(spark, scratch):
    from datetime import datetime, timedelta

    t0 = datetime(2026, 1, 1)
    rows = [(i % 7, (i * 3) % 11, i % 5, None if i % 13 == 0 else t0 + timedelta(minutes=37 * i)) for i in range(300)]
    rows += rows[:20]  # re-delivered rows count again
    folder, df = _split_links(spark, scratch, rows, 4)
    table, checkpoint = os.path.join(scratch, "deg"), os.path.join(scratch, "ckpt")
    streams.maintain_out_degrees(spark, folder, table, checkpoint, max_files_per_trigger=1)
    streams.maintain_out_degrees(spark, folder, table, checkpoint, max_files_per_trigger=1)  # restart: no new input
    got = sorted(map(tuple, streams.out_degree_table(spark, table).collect()))
    assert got == sorted(map(tuple, graph.out_degrees(df).collect()))
    adj, adj_ckpt = os.path.join(scratch, "adj"), os.path.join(scratch, "adj-ckpt")
    streams.maintain_adjacency(spark, folder, adj, adj_ckpt, max_files_per_trigger=2)
    assert sorted(map(str, streams.adjacency_table(spark, adj).collect())) == sorted(
        map(str, graph.weighted_adjacency(df).collect()))
    hours, hours_ckpt = os.path.join(scratch, "hours"), os.path.join(scratch, "hours-ckpt")
    streams.maintain_hourly_counts(spark, folder, hours, hours_ckpt, max_files_per_trigger=1)
    hourly = streams.hourly_table(spark, hours).collect()
    assert sum(r["edges"] for r in hourly) == sum(1 for r in rows if r[3] is not None)


def test_compaction_keeps_results_and_later_batches(spark, scratch):
    from datetime import datetime

    t0 = datetime(2026, 1, 1)
    first = [(i % 5, i % 7, 1, t0) for i in range(50)]
    folder, df1 = _split_links(spark, scratch, first, 2)
    table, checkpoint = os.path.join(scratch, "deg"), os.path.join(scratch, "ckpt")
    streams.maintain_out_degrees(spark, folder, table, checkpoint, max_files_per_trigger=1)
    assert streams.compact(spark, table, streams.merge_out_degrees) >= 0
    more = spark.createDataFrame([(9, 1, 1, t0), (1, 9, 1, t0)], "src long, dst long, weight long, observed_at timestamp")
    more.write.mode("append").parquet(folder)
    streams.maintain_out_degrees(spark, folder, table, checkpoint, max_files_per_trigger=1)
    want = sorted(map(tuple, graph.out_degrees(df1.unionByName(more)).collect()))
    assert sorted(map(tuple, streams.out_degree_table(spark, table).collect())) == want
    streams.compact(spark, table, streams.merge_out_degrees)
    assert sorted(map(tuple, streams.out_degree_table(spark, table).collect())) == want
