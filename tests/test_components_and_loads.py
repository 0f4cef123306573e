"""Components, route loads and edge changes against small graphs worked out by hand and a plain search."""

from collections import Counter, defaultdict

from graphs import edges_of

from edgeloom import queries
from edgeloom.operators import components, reach
from edgeloom.streaming import tables


def test_components_ignore_direction_and_keep_lone_loops(spark):
    edges = edges_of(spark, "3 2, 2 3, 9 2, 7 7, 5 8, 8 5, 5 8", weighted=False)
    found = {r["id"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {2: 2, 3: 2, 9: 2, 7: 7, 5: 5, 8: 5}
    assert components.connected_components(edges.where("false")).count() == 0


def test_components_equal_a_plain_search(spark, tables_dir):
    neighbours = defaultdict(set)
    for r in queries.links(spark, tables_dir).collect():
        neighbours[r["src"]].add(r["dst"])
        neighbours[r["dst"]].add(r["src"])
    expected = {}
    for start in sorted(neighbours):
        todo = [start] if start not in expected else []
        while todo:
            if (at := todo.pop()) not in expected:
                expected[at] = start
                todo += neighbours[at]
    assert {r["id"]: r["component"] for r in queries.connected_components_query(spark, tables_dir).collect()} == expected


def test_loads_of_a_chain_with_branches(spark):
    state = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 2), (7, 1)], "id long, prev long")
    assert {r["id"]: r["routes"] for r in reach.route_load(state, 1).collect()} == {1: 7, 2: 5, 3: 3, 4: 2, 5: 1, 6: 1, 7: 1}
    assert reach.route_load(state.where("false"), 1).count() == 0


def test_loads_equal_the_routes_spelled_out(spark, tables_dir):
    routes = queries.shortest_path_routes_query(spark, tables_dir).collect()
    expected = Counter(id for r in routes for id in r["route"])
    assert {r["id"]: r["routes"] for r in queries.route_load_query(spark, tables_dir).collect()} == expected


def test_late_changes_never_undo_newer_ones(spark, scratch):
    edges = edges_of(spark, "1 2 5, 1 2 6, 3 4 7, 3 4 7, 5 6 1")
    files = [[(9, 1, 2, None), (4, 5, 6, 8)], [(3, 1, 2, 70), (5, 5, 6, 9), (6, 7, 8, 1), (7, 8, 9, None)]]
    for rows in files:
        spark.createDataFrame(rows, "change_id long, src long, dst long, weight long").coalesce(1).write.mode("append").parquet(f"{scratch}/changes")
        for _ in range(2):  # the second start finds nothing new
            tables.maintain_changes(spark, f"{scratch}/changes", f"{scratch}/table", f"{scratch}/progress")
    found = tables.changed_edges(spark, edges, f"{scratch}/table").collect()
    assert sorted(map(tuple, found)) == [(3, 4, 7), (3, 4, 7), (5, 6, 9), (7, 8, 1)]


def test_shuffles_grow_with_the_edges(spark, monkeypatch):
    from edgeloom import session

    monkeypatch.setattr(session, "SHUFFLED_ROWS", 5)
    before, planned = session.partitions(spark), []
    monkeypatch.setattr(components, "components", lambda links, real=components.components: planned.append(session.partitions(spark)) or real(links))
    edges = spark.range(45).selectExpr("id AS src", "0L AS dst")
    assert {r["component"] for r in components.connected_components(edges).collect()} == {0}
    assert planned == [9] and session.partitions(spark) == before


def _planned(spark, monkeypatch, module) -> list[int]:
    """The partition counts with which ``module`` stores tables, at five edges a partition."""
    from edgeloom import session

    monkeypatch.setattr(session, "SHUFFLED_ROWS", 5)
    planned = []
    monkeypatch.setattr(module, "stored", lambda rows, label, real=module.stored: planned.append(session.partitions(spark)) or real(rows, label))
    return planned


def test_marks_are_shuffled_by_the_number_of_edges(spark, monkeypatch):
    planned = _planned(spark, monkeypatch, reach)
    edges = spark.range(45).selectExpr("id AS src", "0L AS dst")
    assert reach.reached_by(edges, [1, 2], 1).count() == 3
    assert planned == [9, 9]


def test_offers_are_shuffled_by_the_number_of_edges(spark, monkeypatch, scratch):
    planned = _planned(spark, monkeypatch, queries)
    spark.range(45).selectExpr("id AS src", "0L AS dst", "1L AS weight").write.parquet(f"{scratch}/links.parquet")
    assert {tuple(r) for r in queries.best_candidates_query(spark, scratch).collect()} == {(1, 0, 0, 1), (0, 1, 1, 1)}
    assert queries.relax_edges_query(spark, scratch).count() == 2
    assert planned == [9, 9]


def test_shares_are_shuffled_by_the_number_of_edges(spark, monkeypatch, scratch):
    planned = _planned(spark, monkeypatch, queries)
    spark.range(45).selectExpr("id AS src", "0L AS dst").write.parquet(f"{scratch}/links.parquet")
    ranks = {r["id"]: r["rank"] for r in queries.sum_contributions_query(spark, scratch).collect()}
    assert len(ranks) == 45 and abs(ranks[0] - 1) < 1e-9
    assert queries.rank_contributions_query(spark, scratch).count() == 45
    assert planned == [9, 9]
