"""Updated paths, limited searches and negative cycles against plain calculations on small graphs."""

import random

import pytest
from graphs import edges_of
from test_paths import brute_force

from edgeloom.operators import cycles, paths, routes
from edgeloom.plans import maintenance
from edgeloom.sources.results import save_state


def after_changes(edge_list, changes):
    last = {(u, v): w for _, u, v, w in sorted(changes, key=lambda c: c[0])}
    return [e for e in edge_list if e[:2] not in last] + [(u, v, w) for (u, v), w in last.items() if w is not None]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_updated_paths_equal_a_new_run(spark, scratch, seed):
    pick = random.Random(seed)
    edge_list = [(k, k + 1, 1) for k in range(1, 12)] + [(pick.randint(1, 25), pick.randint(1, 25), pick.randint(0, 6)) for _ in range(45)]
    pairs = [e[:2] for e in pick.sample(edge_list, 14)] + [(pick.randint(1, 30), pick.randint(1, 30)) for _ in range(6)]
    changes = [(k, *pick.choice(pairs), pick.choice([None, None, 0, 1, 3, 9])) for k in range(30)]
    pick.shuffle(changes)
    edges = spark.createDataFrame(edge_list, "src long, dst long, weight long")
    save_state(routes.converged_paths(spark, edges, 1).state, f"{scratch}/before")
    log = spark.createDataFrame(changes, "change_id long, src long, dst long, weight long")
    found = maintenance.update_paths_job(spark, f"{scratch}/before", edges, log, 1, f"{scratch}/after")
    old, new = brute_force(edge_list, 1, 99), brute_force(after_changes(edge_list, changes), 1, 99)
    assert {r["id"]: (r["distance"], r["prev"]) for r in found.collect()} == new
    moved = {r["id"]: (r["old_distance"], r["new_distance"]) for r in spark.read.parquet(f"{scratch}/after/moved").collect()}
    expected = {v: (old.get(v, (None,))[0], new.get(v, (None,))[0]) for v in {*old, *new}}
    assert moved == {v: d for v, d in expected.items() if d[0] != d[1]}


def test_a_source_can_lose_and_gain_its_edges(spark):
    edges = edges_of(spark, "1 2 1, 2 3 1")
    state = routes.converged_paths(spark, edges, 1).state
    change = lambda *rows: spark.createDataFrame(rows, "change_id long, src long, dst long, weight long")
    assert maintenance.update_paths(spark, state, edges, change((1, 1, 2, None)), 1).count() == 0
    gained = maintenance.update_paths(spark, state.where("false"), edges_of(spark, "2 3 1"), change((1, 1, 2, 5)), 1)
    assert sorted((r["id"], r["distance"], r["prev"]) for r in gained.collect()) == [(1, 0, 1), (2, 5, 1), (3, 6, 2)]


def test_stopped_searches_leave_no_distances(spark, scratch):
    # hub 1 settles, hub 2 has a long chain ahead, hub 3 is on a negative cycle, and hub 4 has no edge
    edges = edges_of(spark, "1 50 2, 1 51 3, 2 60 1, 60 61 1, 61 62 1, 62 63 1, 63 64 1, 3 70 1, 70 3 -2, 50 4 1")
    found = {r["hub"]: tuple(r)[1:] for r in maintenance.hub_paths_job(spark, edges, [1, 2, 3, 4], 4, f"{scratch}/hubs").collect()}
    assert found == {1: ("converged", 3, 4, 3), 2: ("stopped", None, None, None), 3: ("stopped", None, None, None)}
    assert {r["hub"] for r in spark.read.parquet(f"{scratch}/hubs").collect()} == {1}
    raised = {r["hub"]: r["rounds"] for r in maintenance.hub_paths_job(spark, edges, [1, 2], 9, f"{scratch}/more").collect()}
    assert raised == {1: 3, 2: 6}


def test_vertices_of_negative_cycles_are_listed(spark):
    # two separate negative cycles, one that no path reaches, a closed walk of sum 0, and weights whose sum needs more than 64 bits
    text = "1 2 1, 2 3 -5, 3 2 1, 3 4 1, 1 5 0, 5 6 2, 6 5 -2, 1 7 1, 7 7 -1, 7 8 3, 90 91 -1, 91 90 -1, 1 9 9000000000000000000, 9 10 9000000000000000000"
    endless, cycle = cycles.endless_distances(spark, edges_of(spark, text), 1)
    assert sorted(r["id"] for r in endless.collect()) == [2, 3, 4, 7, 8]
    assert [(r["position"], r["id"], int(r["weight"]), int(r["total"])) for r in cycle.orderBy("position").collect()] == [(0, 2, 1, -4), (1, 3, -5, -4)]
    endless, cycle = cycles.endless_distances(spark, edges_of(spark, "1 2 -3, 2 3 1, 3 2 -1"), 1)
    assert endless.count() == 0 and cycle is None


def test_a_circle_proves_a_negative_cycle_early(spark):
    chain = ", ".join(f"{k} {k + 1} 1" for k in range(3, 400))
    with pytest.raises(paths.NegativeCycleError, match="is on a negative cycle"):
        routes.converged_paths(spark, edges_of(spark, f"1 2 1, 2 1 -2, 1 3 1, {chain}"), 1)
