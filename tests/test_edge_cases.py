"""Inputs that once gave wrong results: huge distances, odd line ends, other time zones, unfinished folders."""

import datetime
import os

import pytest
from graphs import edges_of
from pyspark.sql import functions as F
from edgeloom.operators import graph, paths, rank, routes
from edgeloom.streaming import tables


def test_huge_distances_do_not_stop_a_run(spark):
    big = 3 * 10**18
    run = paths.shortest_paths(spark, edges_of(spark, f"1 2 {big}, 2 3 {big}, 1 4 {big}, 3 5 1"), 1)
    assert {r["id"]: r["distance"] for r in run.state.collect() if r["id"] != 1} == {2: big, 3: 2 * big, 4: big, 5: 2 * big + 1}
    assert run.progress[-1]["reached"] >= 4


def test_round_limit(spark):
    chain = edges_of(spark, "1 2 1, 2 3 1, 3 4 1, 4 5 1")
    with pytest.raises(paths.RoundLimitError):
        paths.shortest_paths(spark, chain, 1, round_limit=2)
    assert paths.shortest_paths(spark, chain, 1, round_limit=10).state.count() >= 4


def test_hours_and_days_are_utc(spark):
    rows = spark.sql("select 1L src, 2L dst, 5L weight, timestamp_seconds(s) observed_at from values (3600 * 20), (3600 * 20 + 3599) t(s)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert [r["s"] for r in tables.hourly_partials(rows).select(F.unix_seconds("window_start").alias("s")).collect()] == [72000]
        assert [str(r["day"]) for r in graph.edge_growth_by_day(rows).collect()] == ["1970-01-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_compaction_passes_over_unfinished_folders(spark, scratch):
    table = os.path.join(scratch, "degrees")
    total = lambda: tables.out_degree_table(spark, table).agg(F.sum("out_degree")).first()[0]
    for batch in (0, 1):
        spark.createDataFrame([(1, 50)], "id long, out_degree long").write.parquet(f"{table}/batch_id={batch}")
    # made up: a base that another run left half-written
    spark.createDataFrame([(1, 7)], "id long, out_degree long").write.parquet(f"{table}.compacted/upto=1")
    os.remove(f"{table}.compacted/upto=1/_SUCCESS")
    assert total() == 100
    assert tables.compact(spark, table, tables.merge_out_degrees) == 1
    assert tables.compact(spark, table, tables.merge_out_degrees) == 1
    assert total() == 100
    spark.createDataFrame([(1, 5)], "id long, out_degree long").write.parquet(f"{table}/batch_id=2")
    os.remove(f"{table}/batch_id=2/_SUCCESS")
    assert tables.compact(spark, table, tables.merge_out_degrees) == 1


def test_ranks_are_combined_before_the_shuffle(spark):
    ranks = rank.pagerank(spark, edges_of(spark, ",".join(f"{i} 1" for i in range(2, 40)), weighted=False), 3).ranks
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9


def test_steps_split_a_hot_source(spark):
    size = 40_000
    hub = spark.range(size).select((F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))).alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1).cast("long").alias("weight"))
    state = spark.range(size).select("id", F.lit(1).cast("long").alias("distance"), F.lit(1).alias("hops"), F.lit(0).cast("long").alias("prev"), F.lit(0.5).alias("rank"))
    state = state.repartition(8, "id").checkpoint()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        for step in (paths.relax_edges(state, hub), rank.rank_contributions(state, hub), routes.path_certificate(hub, state, 0)):
            rows = step.collect()
            assert "skew=true" in step._jdf.queryExecution().executedPlan().toString()
            assert len(rows) >= size
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_bounded_searches_may_pass_a_negative_cycle(spark):
    cycle = edges_of(spark, "1 2 -1, 2 1 -1")
    start = lambda bound: spark.createDataFrame([(bound, 1, 0, 0, 1)], "most int, id long, distance long, hops int, prev long")
    run = paths.run_rounds(spark, cycle, start(6), keys=("most",), bound="most", fail_round=2)
    assert {r["id"]: r["distance"] for r in run.state.collect()} == {1: -6, 2: -5}
    with pytest.raises(paths.NegativeCycleError):
        paths.run_rounds(spark, cycle, start(None), keys=("most",), bound="most", fail_round=2)
