import random

import pytest
from graphs import edges_of

from edgeloom.operators import paths, routes

F1 = "1 2 7, 1 3 2, 3 2 3, 2 4 1, 3 4 9, 4 5 2, 6 1 4"


def rows(df):
    return sorted((r["id"], r["distance"], r["prev"]) for r in df.collect())


@pytest.mark.parametrize(
    "k,expected",
    [
        (1, [(1, 0, 1), (2, 7, 1), (3, 2, 1)]),
        (2, [(1, 0, 1), (2, 5, 3), (3, 2, 1), (4, 8, 2)]),
        (3, [(1, 0, 1), (2, 5, 3), (3, 2, 1), (4, 6, 2), (5, 10, 4)]),
        (None, [(1, 0, 1), (2, 5, 3), (3, 2, 1), (4, 6, 2), (5, 8, 4)]),
    ],
)
def test_hop_bounded_and_converged(spark, k, expected):
    assert rows(paths.shortest_paths(spark, edges_of(spark, F1), 1, k).state) == expected


@pytest.mark.parametrize("source", [5, 99])
def test_dangling_or_unknown_source_reaches_nothing(spark, source):
    assert rows(paths.shortest_paths(spark, edges_of(spark, F1), source, None).state) == []


def test_zero_rounds_reach_only_the_source(spark):
    assert rows(paths.shortest_paths(spark, edges_of(spark, F1), 1, 0).state) == [(1, 0, 1)]


@pytest.mark.parametrize(
    "text,source,expected",
    [
        ("1 2 5, 1 2 3, 1 3 4, 2 2 1, 2 3 2, 3 1 1", 1, [(1, 0, 1), (2, 3, 1), (3, 4, 1)]),
        ("1 2 1, 1 3 1, 2 4 1, 3 4 1, 1 9 1, 9 5 2, 4 5 1", 1,
         [(1, 0, 1), (2, 1, 1), (3, 1, 1), (4, 2, 2), (5, 3, 9), (9, 1, 1)]),
        ("5 1 1, 1 2 0, 2 1 0", 5, [(1, 1, 5), (2, 1, 1), (5, 0, 5)]),
        ("1 2 2, 1 3 5, 3 2 -4, 2 4 1", 1, [(1, 0, 1), (2, 1, 3), (3, 5, 1), (4, 2, 2)]),
        ("1 2 2000000000, 2 3 2000000000, 1 4 2147483647", 1,
         [(1, 0, 1), (2, 2000000000, 1), (3, 4000000000, 2), (4, 2147483647, 1)]),
        ("1 2 1, 2 3 1, 3 4 1, 4 5 1, 5 6 1, 6 7 1, 1 3 100, 1 4 100, 1 5 100, 1 6 100, 1 7 100", 1,
         [(1, 0, 1), (2, 1, 1), (3, 2, 2), (4, 3, 3), (5, 4, 4), (6, 5, 5), (7, 6, 6)]),
    ],
)
def test_tie_order_cycles_negative_and_wide_sums(spark, text, source, expected):
    assert rows(routes.converged_paths(spark, edges_of(spark, text), source).state) == expected


def test_negative_cycle_fails_when_converging(spark):
    edges = edges_of(spark, "1 2 1, 2 3 -2, 3 2 1")
    assert rows(paths.shortest_paths(spark, edges, 1, 4).state) == [(1, 0, 1), (2, 0, 3), (3, -2, 2)]
    with pytest.raises(paths.NegativeCycleError):
        routes.converged_paths(spark, edges, 1)


def brute_force(edge_list, source, rounds):
    """Synchronous rounds over every edge, straight from the definition."""
    if not any(u == source for u, _, _ in edge_list):
        return {}
    state = {source: (0, 0, source)}
    for _ in range(rounds):
        new = dict(state)
        for u, v, w in edge_list:
            if u in state:
                d, h, _ = state[u]
                offer = (d + w, h + 1, u)
                if v not in new or offer < new[v]:
                    new[v] = offer
        if new == state:
            break
        state = new
    return {k: (v[0], v[2]) for k, v in state.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force_with_hot_sources(spark, seed):
    rng = random.Random(seed)
    edge_list = [(rng.randint(1, 12), rng.randint(1, 12), rng.randint(0, 9)) for _ in range(60)]
    edge_list += [(1, rng.randint(1, 30), rng.randint(0, 9)) for _ in range(40)]
    edges = spark.createDataFrame(edge_list, "src long, dst long, weight long")
    for k in (2, 5):
        got = paths.shortest_paths(spark, edges, 1, k, hot_limit=5).state
        assert {r["id"]: (r["distance"], r["prev"]) for r in got.collect()} == brute_force(edge_list, 1, k)
    got = routes.converged_paths(spark, edges, 1, hot_limit=3).state
    assert {r["id"]: (r["distance"], r["prev"]) for r in got.collect()} == brute_force(edge_list, 1, 200)


def test_routes_and_certificate(spark):
    edges = edges_of(spark, F1)
    state = routes.converged_paths(spark, edges, 1).state
    got = {r["id"]: (r["hops"], r["route"]) for r in routes.shortest_path_routes(state, 1).collect()}
    assert got == {1: (0, [1]), 3: (1, [1, 3]), 2: (2, [1, 3, 2]), 4: (3, [1, 3, 2, 4]), 5: (4, [1, 3, 2, 4, 5])}
    assert routes.path_certificate(edges, state.select("id", "distance", "prev"), 1).count() == 0
    bounded = paths.shortest_paths(spark, edges, 1, 2).state.select("id", "distance", "prev")
    kinds = {r["kind"] for r in routes.path_certificate(edges, bounded, 1).collect()}
    assert "loose" in kinds


def test_nearest_hub_reverse_and_hops(spark):
    edges = edges_of(spark, F1)
    hub = {r["id"]: (r["distance"], r["hub"]) for r in routes.nearest_hub_distances(spark, edges, [1, 4]).collect()}
    assert hub[5] == (2, 4) and hub[2] == (5, 1) and hub[4] == (0, 4)
    back = {r["id"]: (r["distance"], r["next"]) for r in routes.reverse_shortest_paths(spark, edges, 4).collect()}
    assert back == {4: (0, 4), 2: (1, 4), 3: (4, 2), 1: (6, 3), 6: (10, 1)}
    hops = {r["id"]: (r["hops"], r["prev"]) for r in routes.hop_distances(spark, edges, 1).collect()}
    assert hops == {1: (0, 1), 2: (1, 1), 3: (1, 1), 4: (2, 2), 5: (3, 4)}


def test_single_steps_compose_to_a_round(spark):
    edges = edges_of(spark, F1)
    two = paths.shortest_paths(spark, edges, 1, 2).state
    three = paths.best_candidates(two, paths.relax_edges(two, edges))
    assert rows(three) == rows(paths.shortest_paths(spark, edges, 1, 3).state)
    init = {r["id"]: r["distance"] for r in paths.init_distances(edges, 1).collect()}
    assert init == {1: 0, 2: None, 3: None, 4: None, 6: None}


def test_rounds_read_the_state_from_memory_and_free_it(spark):
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, plans = held(), []
    edges = edges_of(spark, F1)
    run = paths.run_rounds(spark, edges, paths.source_state(edges, 1), on_round=lambda _, state: plans.append(state._jdf.queryExecution().executedPlan().toString()))
    assert len(plans) == 5 and all("InMemoryTableScan" in plan for plan in plans)
    assert rows(run.state) == [(1, 0, 1), (2, 5, 3), (3, 2, 1), (4, 6, 2), (5, 8, 4)]
    assert held() == before
