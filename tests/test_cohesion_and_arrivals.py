"""Strong components, closed parts, triangles and timed routes against plain searches."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from math import gcd

import duckdb
import numpy as np
import pytest
from graphs import edges_of

from edgeloom import queries, reference_sql
from edgeloom.operators import arrivals, cohesion


def reach(edges):
    """For each vertex all vertices it reaches, itself included."""
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    found = {}
    for start in {v for e in edges for v in e}:
        seen, todo = {start}, [start]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        found[start] = seen
    return found


def plain_components(edges):
    reached = reach(edges)
    return {v: min(w for w in reached[v] if v in reached[w]) for v in reached}


def plain_cycles(edges):
    """Periods from the lengths of closed walks, by stepping sets of vertices."""
    reached, parts = reach(edges), defaultdict(set)
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    for v, component in plain_components(edges).items():
        parts[component].add(v)
    found = {}
    for component, members in parts.items():
        if any(reached[v] != members for v in members):
            continue
        at, period = {component}, 0
        for length in range(1, 3 * len(members) + 3):
            at = {w for v in at for w in after[v]}
            if component in at:
                period = gcd(period, length)
        found[component] = (len(members), period or 1)
    return found


def random_edges(seed, vertices, count):
    rng = np.random.default_rng(seed)
    return [(int(a), int(b)) for a, b in rng.integers(-3, vertices - 3, (count, 2))]


RINGS = [(5, 1), (1, 2), (2, 5), (2, 5), (5, 9), (9, 10), (10, 11), (11, 12), (12, 9), (10, 9), (20, 21), (21, 20), (30, 30), (30, 31), (40, 40), (12, 13), (13, 13), (50, 9)]


@pytest.mark.parametrize("edges", [RINGS, random_edges(1, 60, 75), random_edges(2, 40, 60)], ids=["rings", "sparse", "denser"])
def test_strong_components_and_their_periods(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r["id"]: r["component"] for r in cohesion.strong_components(spark, df).collect()} == plain_components(edges)
    assert {r["component"]: (r["vertices"], r["period"]) for r in cohesion.rank_cycles(spark, df).collect()} == plain_cycles(edges)


def test_an_empty_graph_has_no_parts(spark):
    none = edges_of(spark, "1 2", weighted=False).where("false")
    assert [cohesion.strong_components(spark, none).count(), cohesion.rank_cycles(spark, none).count(), cohesion.triangle_counts(none).count()] == [0, 0, 0]


def test_triangles_ignore_direction_loops_and_repeated_edges(spark):
    edges = random_edges(3, 25, 120) + [(100, i) for i in range(-3, 22)] + [(200, 200)]
    pairs = {frozenset(e) for e in edges if e[0] != e[1]}
    ids = {v for e in edges for v in e}
    expected = dict.fromkeys(ids, 0)
    for three in combinations(sorted(ids), 3):
        if all(frozenset(p) in pairs for p in combinations(three, 2)):
            for v in three:
                expected[v] += 1
    found = cohesion.triangle_counts(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r["id"]: r["triangles"] for r in found} == expected


def test_triangles_equal_their_sql(spark, tables_dir):
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW links AS SELECT * FROM '{tables_dir}/links.parquet'")
        expected = db.sql(reference_sql.TRIANGLE_COUNTS_SQL).fetchall()
    assert sorted(map(tuple, queries.triangle_counts_query(spark, tables_dir).collect())) == sorted(expected)


def test_arrivals_follow_the_order_of_times(spark):
    rng = np.random.default_rng(4)
    start = datetime(2026, 1, 1)
    # few distinct times, so that many are equal, and some are missing
    rows = [(int(a), int(b), None if t == 0 else start + timedelta(microseconds=int(t))) for a, b, t in rng.integers(0, (40, 40, 30), (150, 3))]
    rows += [(1, 50, start), (50, 51, start), (51, 52, start - timedelta(days=1)), (1, 53, None), (54, 55, start)]
    timed = sorted((t, a, b) for a, b, t in rows if t)
    expected = {1: datetime.min}
    for _ in timed:  # equal times may follow each other in any order
        for t, a, b in timed:
            if a in expected and expected[a] <= t < expected.get(b, datetime.max):
                expected[b] = t
    del expected[1]
    found = arrivals.earliest_arrivals(spark, spark.createDataFrame(rows, "src long, dst long, observed_at timestamp"), 1)
    assert {r["id"]: r["at"] for r in found.selectExpr("id", "cast(arrived_at as timestamp_ntz) as at").collect()} == expected
