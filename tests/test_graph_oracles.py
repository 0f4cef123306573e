"""The named queries against the reference SQL, over the small test tables and the odd copy."""

import math
import os

import duckdb
import pytest

from edgeloom import queries, reference_sql

TABLES = ["links", "link_changes", "edge_lines", "path_snapshot", "rank_snapshot", "route_requests", "launches"]
ITERATIVE = ["bounded_shortest_paths", "shortest_paths", "pagerank", "hop_distances", "bounded_paths_sweep", "path_progress"]


def normal(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 12)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def compare(spark, folder, name):
    got = getattr(queries, f"{name}_query")(spark, folder).collect()
    want = duck(folder).execute(reference_sql.ALL[name]).fetchall()
    assert sorted(map(normal, got), key=repr) == sorted(map(normal, want), key=repr)


def test_route_requests_match_per_request_reference(spark, tables_dir):
    """Every valid request against its own recursive reference search."""
    con = duck(tables_dir)
    got = {}
    for r in queries.route_request_paths_query(spark, tables_dir).collect():
        got.setdefault(r["request_id"], set()).add((r["id"], r["distance"], r["prev"]))
    requests = con.execute("SELECT request_id, source, max_hops FROM route_requests").fetchall()
    for request_id, source, max_hops in requests:
        if source is None or (max_hops is not None and max_hops < 0):
            assert request_id not in got
            continue
        rounds = 80 if max_hops is None else max_hops
        sql = f"SELECT id, distance, prev FROM ({reference_sql.paths_after(rounds, source)})"
        want = set(con.execute(sql).fetchall())
        assert got.get(request_id, set()) == want, request_id
