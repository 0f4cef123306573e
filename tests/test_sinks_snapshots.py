import os
import random
from decimal import Decimal

import pytest
from graphs import edges_of

from edgeloom.operators import paths, rank
from edgeloom.plans import snapshots
from edgeloom.sources import results

F1 = "1 2 7, 1 3 2, 3 2 3, 2 4 1, 3 4 9, 4 5 2, 6 1 4"


def java_style(x: float) -> str:
    """Java's Double.toString layout built from Python's shortest round-trip digits."""
    if x == 0:
        return "0.0"
    d = Decimal(repr(x))
    if 1e-3 <= abs(x) < 1e7:
        text = format(d, "f")
        return text if "." in text else text + ".0"
    sign, digits, exponent = d.as_tuple()
    shown = "".join(map(str, digits)).rstrip("0") or "0"
    power = exponent + len(digits) - 1
    return ("-" if sign else "") + shown[0] + "." + (shown[1:] or "0") + "E" + str(power)


def test_distance_lines_round_trip_in_id_order(spark, scratch):
    state = paths.shortest_paths(spark, edges_of(spark, F1), 1, 3).state
    out = os.path.join(scratch, "paths")
    results.write_distances(paths.reachable(state), out)
    back = results.read_distances(spark, out).collect()
    assert [r["line"] for r in back] == ["1\t0 1", "2\t5 3", "3\t2 1", "4\t6 2", "5\t10 4"]
    with pytest.raises(Exception):
        results.write_distances(paths.reachable(state), out)


def test_rank_lines_use_java_double_text(spark, scratch):
    values = [0.0, 1e-4, 0.001, 0.0123, 1 / 3, 1e7, 9999999.5, 1.5e-4, 2.5e-9] + [
        random.Random(7).random() * 10 ** e for e in range(-8, 8)]
    ranks = spark.createDataFrame(list(enumerate(values)), "id long, rank double")
    out = os.path.join(scratch, "ranks")
    results.write_ranks(ranks, out)
    back = {r["id"]: (r["line"], r["rank"]) for r in results.read_ranks(spark, out).collect()}
    for i, v in enumerate(values):
        line, parsed = back[i]
        assert line == f"{i}\t{java_style(v)}"
        assert parsed == v


def test_path_state_saved_then_resumed_equals_longer_run(spark, scratch):
    edges = edges_of(spark, F1)
    two = paths.shortest_paths(spark, edges, 1, 2).state
    saved = os.path.join(scratch, "state")
    results.save_state(two, saved)
    loaded = results.load_state(spark, saved)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, two.collect()))
    resumed = snapshots.resume_shortest_paths(spark, loaded, edges, os.path.join(scratch, "rounds")).state
    converged = paths.shortest_paths(spark, edges, 1, None).state
    assert sorted((r["id"], r["distance"], r["prev"]) for r in resumed.collect()) == sorted(
        (r["id"], r["distance"], r["prev"]) for r in converged.collect())
    assert os.path.isdir(os.path.join(scratch, "rounds", "round-00001"))


def test_rank_state_resume_equals_longer_run(spark, scratch):
    edges = edges_of(spark, F1, weighted=False)
    two = rank.pagerank(spark, edges, 2).state
    # Repeated rows in a saved state collapse before the first round.
    resumed = snapshots.resume_pagerank(spark, two.unionByName(two), edges, 1).ranks
    three = {r["id"]: r["rank"] for r in rank.pagerank(spark, edges, 3).ranks.collect()}
    assert all(abs(r["rank"] - three[r["id"]]) < 1e-12 for r in resumed.collect())


def test_clean_snapshot_and_rank_check(spark):
    snap = spark.createDataFrame(
        [(1, 5, 2, 3), (1, 4, 9, 9), (1, None, None, None), (2, None, None, None), (3, 7, 1, 1), (3, 7, 1, 1)],
        "id long, distance long, hops int, prev long")
    got = sorted(map(tuple, snapshots.clean_path_snapshot(snap).collect()))
    assert got == [(1, 4, 9, 9), (2, None, None, None), (3, 7, 1, 1)]
    ranks = spark.createDataFrame(
        [(1, 0.1, False), (1, 0.1, False), (5, 0.2, False), (6, 0.3, True), (99, 0.0, True), (2, 0.1, False),
         (2, 0.2, False)], "id long, rank double, dangling boolean")
    issues = sorted(map(tuple, snapshots.rank_snapshot_check(ranks, edges_of(spark, F1, weighted=False)).collect()))
    assert issues == [(2, "conflicting_rows"), (5, "flag_mismatch"), (6, "flag_mismatch"), (99, "not_a_vertex")]
