from fractions import Fraction

import pytest
from graphs import edges_of

from edgeloom.operators import rank
from edgeloom.session import RoundStore

F1 = "1 2 7, 1 3 2, 3 2 3, 2 4 1, 3 4 9, 4 5 2, 6 1 4"


def fractions(run):
    return [Fraction(r["rank"]).limit_denominator(1000) for r in run.state.orderBy("id").collect()]


@pytest.mark.parametrize(
    "text,k,expected",
    [
        (F1, 0, ["1/6"] * 6),
        (F1, 1, ["1/6", "1/6", "1/12", "1/4", "1/3", "0"]),
        (F1, 2, ["0", "1/8", "1/12", "5/24", "7/12", "0"]),
        (F1, 3, ["0", "1/24", "0", "1/6", "19/24", "0"]),
        ("1 2 5, 1 2 3, 1 3 4, 2 2 1, 2 3 2, 3 1 1", 1, ["1/3", "7/18", "5/18"]),
        ("1 2 5, 1 2 3, 1 3 4, 2 2 1, 2 3 2, 3 1 1", 2, ["5/18", "5/12", "11/36"]),
        ("1 2 1, 2 1 1, 3 1 1", 3, ["2/3", "1/3", "0"]),
    ],
)
def test_undamped_rounds(spark, text, k, expected):
    got = fractions(rank.pagerank(spark, edges_of(spark, text, weighted=False), k))
    assert got == [Fraction(x) for x in expected]


def test_hot_sources_and_threshold(spark):
    edges = edges_of(spark, F1, weighted=False)
    split = rank.pagerank(spark, edges, 3, hot_limit=1)
    assert fractions(split) == [Fraction(x) for x in ["0", "1/24", "0", "1/6", "19/24", "0"]]
    assert sorted(r["id"] for r in rank.ranks_above(split.ranks, 0.0).collect()) == [2, 4, 5]
    assert rank.ranks_above(rank.pagerank(spark, edges, 0).ranks, 1.0 / 6).count() == 0


def test_single_steps_compose_to_a_round(spark):
    edges = edges_of(spark, F1, weighted=False)
    two = rank.pagerank(spark, edges, 2).state
    three = rank.sum_contributions(two, rank.rank_contributions(two, edges))
    want = {r["id"]: r["rank"] for r in rank.pagerank(spark, edges, 3).ranks.collect()}
    got = {r["id"]: r["rank"] for r in three.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[i] - want[i]) < 1e-12 for i in got)


def test_empty_graph_and_negative_rounds(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert rank.pagerank(spark, empty, 3).state.count() == 0
    with pytest.raises(ValueError):
        rank.pagerank(spark, empty, -1)


def test_trace_keeps_total_rank(spark):
    run = rank.pagerank(spark, edges_of(spark, F1, weighted=False), 4, trace=True)
    assert [p["round"] for p in run.progress] == [1, 2, 3, 4]
    assert all(abs(p["total"] - 1.0) < 1e-12 for p in run.progress)


def test_a_round_reads_the_last_ranks_once(spark, monkeypatch):
    scans, keep = [], RoundStore.keep

    def counted(store, df, metrics=None):
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        scans.append(sum(leaves.apply(i).nodeName() == "Scan ExistingRDD" for i in range(leaves.size())))
        return keep(store, df, metrics)

    monkeypatch.setattr(RoundStore, "keep", counted)
    assert fractions(rank.pagerank(spark, edges_of(spark, F1), 3)) == [Fraction(x) for x in ["0", "1/24", "0", "1/6", "19/24", "0"]]
    # the first state comes from the edges, and round 1 reads it from memory
    assert len(scans) == 4 and max(scans[2:]) == 1
