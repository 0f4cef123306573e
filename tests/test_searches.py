"""Searches that share paths against separate ones on small graphs."""

import random

import pytest
from graphs import edges_of
from test_paths import brute_force

from edgeloom.operators.searches import search_side_by_side


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shared_searches_equal_separate_ones(spark, seed):
    pick = random.Random(seed)
    # vertex 1 has the most edges; 40 reaches others but not vertex 1, and 41 has no out-edge
    edge_list = [(1, pick.randint(2, 30), pick.randint(0, 5)) for _ in range(25)] + [(pick.randint(1, 30), pick.randint(1, 30), pick.randint(0, 5)) for _ in range(60)]
    edge_list += [(40, 42, 1), (42, 43, 0), (7, 41, 2)]
    sources = [1, 2, 3, 7, 40, 41]
    edges = spark.createDataFrame(edge_list, "src long, dst long, weight long")
    found = search_side_by_side(spark, edges, spark.createDataFrame([(s,) for s in sources], "source long"))
    rows = {s: {} for s in sources}
    for r in found.rows.collect():
        rows[r["source"]][r["id"]] = (r["distance"], r["prev"])
    assert found.pivot == 1 and found.unsettled.isEmpty()
    assert rows == {s: brute_force(edge_list, s, 99) if s != 41 else {} for s in sources}


def test_a_search_settles_although_the_shared_one_was_stopped(spark):
    # vertex 1 has the most edges but needs 5 rounds to come to 15, which vertex 2 reaches at once
    edges = edges_of(spark, "1 11 1, 1 20 1, 1 21 1, 11 12 1, 12 13 1, 13 14 1, 14 15 1, 2 1 5, 2 11 1, 2 13 1, 2 15 1")
    found = search_side_by_side(spark, edges, spark.createDataFrame([(1,), (2,)], "source long"), max_rounds=4)
    assert [r["source"] for r in found.unsettled.collect()] == [1]
    rows = {r["id"]: (r["distance"], r["hops"], r["prev"]) for r in found.rows.where("source = 2").collect()}
    assert rows == {2: (0, 0, 2), 1: (5, 1, 2), 11: (1, 1, 2), 12: (2, 2, 11), 13: (1, 1, 2), 14: (2, 2, 13), 15: (1, 1, 2), 20: (6, 2, 1), 21: (6, 2, 1)}
