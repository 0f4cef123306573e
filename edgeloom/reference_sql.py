"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant reads the tables as views named after them (``links``,
``path_snapshot``, ``route_requests``) and states the result of the query of
the same name independently of the Spark plans: the path and rank oracles
iterate with a recursive CTE in which every vertex also keeps its own row
along a zero-cost "stay" edge, so round ``k`` holds the state after exactly
``k`` rounds. Tests compare the Spark queries with these.
"""

VERTICES_SQL = "SELECT src AS id FROM links UNION SELECT dst FROM links"

VERTEX_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({VERTICES_SQL})"

DANGLING_VERTICES_SQL = "SELECT DISTINCT dst AS id FROM links WHERE dst NOT IN (SELECT src FROM links)"

ROOT_VERTICES_SQL = """
SELECT src AS id, count(*)::BIGINT AS out_degree FROM links
WHERE src NOT IN (SELECT dst FROM links) GROUP BY src
"""

OUT_DEGREES_SQL = f"""
SELECT v.id, coalesce(d.n, 0)::BIGINT AS out_degree
FROM ({VERTICES_SQL}) v LEFT JOIN (SELECT src, count(*) AS n FROM links GROUP BY src) d ON d.src = v.id
"""

IN_DEGREES_SQL = f"""
SELECT v.id, coalesce(d.n, 0)::BIGINT AS in_degree
FROM ({VERTICES_SQL}) v LEFT JOIN (SELECT dst, count(*) AS n FROM links GROUP BY dst) d ON d.dst = v.id
"""

ADJACENCY_SQL = f"""
SELECT v.id, coalesce(a.neighbors, []::BIGINT[]) AS neighbors
FROM ({VERTICES_SQL}) v
LEFT JOIN (SELECT src, list_sort(list(dst)) AS neighbors FROM links GROUP BY src) a ON a.src = v.id
"""

GRAPH_PROFILE_SQL = f"""
SELECT
  (SELECT count(*) FROM links)::BIGINT AS edges,
  (SELECT count(*) FROM ({VERTICES_SQL}))::BIGINT AS vertices,
  (SELECT count(*) FROM ({DANGLING_VERTICES_SQL}))::BIGINT AS dangling,
  (SELECT count(DISTINCT src) FROM links WHERE src NOT IN (SELECT dst FROM links))::BIGINT AS roots,
  (SELECT count(*) FROM links WHERE src = dst)::BIGINT AS self_loops,
  ((SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)))::BIGINT
    AS extra_parallel,
  ((SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT * FROM links)))::BIGINT
    AS repeated_rows,
  (SELECT count(*) FROM links WHERE weight = 0)::BIGINT AS zero_weight,
  (SELECT min(weight) FROM links)::BIGINT AS min_weight,
  (SELECT max(weight) FROM links)::BIGINT AS max_weight
"""

PARALLEL_EDGES_SQL = """
SELECT src, dst, count(*)::BIGINT AS edges, count(DISTINCT weight)::BIGINT AS distinct_weights,
       min(weight)::BIGINT AS min_weight, max(weight)::BIGINT AS max_weight
FROM links GROUP BY src, dst HAVING count(*) >= 2
"""

OUT_DEGREE_DISTRIBUTION_SQL = f"""
SELECT out_degree, count(*)::BIGINT AS vertices FROM ({OUT_DEGREES_SQL}) GROUP BY out_degree
"""

TOP_OUT_DEGREE_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, src ASC))::INTEGER AS position, src AS id, n::BIGINT AS out_degree,
       n::DOUBLE / (SELECT count(*) FROM links) AS share
FROM (SELECT src, count(*) AS n FROM links GROUP BY src)
ORDER BY n DESC, src ASC LIMIT 20
"""

EDGE_GROWTH_BY_DAY_SQL = """
WITH timed AS (SELECT src, dst, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM links
               WHERE observed_at IS NOT NULL),
firsts AS (SELECT id, min(day) AS day FROM (SELECT src AS id, day FROM timed UNION ALL SELECT dst, day FROM timed)
           GROUP BY id)
SELECT d.day, d.edges, coalesce(f.n, 0)::BIGINT AS new_vertices
FROM (SELECT day, count(*)::BIGINT AS edges FROM timed GROUP BY day) d
LEFT JOIN (SELECT day, count(*) AS n FROM firsts GROUP BY day) f ON f.day = d.day
"""

INIT_DISTANCES_SQL = """
SELECT DISTINCT src AS id,
  CASE WHEN src = 1 THEN 0::BIGINT END AS distance,
  CASE WHEN src = 1 THEN 0::INTEGER END AS hops,
  CASE WHEN src = 1 THEN 1::BIGINT END AS prev
FROM links
"""

CLEAN_PATH_SNAPSHOT_SQL = """
SELECT id,
  min({'d': distance, 'h': hops, 'p': prev}) FILTER (WHERE distance IS NOT NULL).d AS distance,
  min({'d': distance, 'h': hops, 'p': prev}) FILTER (WHERE distance IS NOT NULL).h AS hops,
  min({'d': distance, 'h': hops, 'p': prev}) FILTER (WHERE distance IS NOT NULL).p AS prev
FROM path_snapshot GROUP BY id
"""

REACHABLE_SQL = "SELECT id, distance, prev FROM path_snapshot WHERE distance IS NOT NULL"


def path_states(rounds: int, source: int = 1) -> str:
    """A WITH clause: ``s`` holds the state after each of ``rounds`` rounds ``k`` from ``source``."""
    return f"""
WITH RECURSIVE
v AS ({VERTICES_SQL}),
m AS (SELECT src, dst, weight, false AS stay FROM links UNION ALL SELECT id, id, 0, true FROM v),
s(k, id, distance, hops, prev) AS (
  SELECT 0, id, 0::BIGINT, 0, id FROM v WHERE id = {source} AND id IN (SELECT src FROM links)
  UNION ALL
  SELECT * FROM (
    SELECT s.k + 1 AS k, m.dst AS id, s.distance + m.weight AS d,
           CASE WHEN stay THEN s.hops ELSE s.hops + 1 END AS h,
           CASE WHEN stay THEN s.prev ELSE s.id END AS p
    FROM s JOIN m ON m.src = s.id WHERE s.k < {rounds})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY d, h, p) = 1)
"""


def paths_after(rounds: int, source: int = 1) -> str:
    """State after exactly ``rounds`` rounds from ``source``: id, distance, hops, prev."""
    return f"{path_states(rounds, source)} SELECT id, distance, hops::INTEGER AS hops, prev FROM s WHERE k = {rounds}"


def hops_after(rounds: int, source: int = 1) -> str:
    """Fewest edges from ``source`` with the least predecessor, weights ignored: id, hops, prev."""
    return f"""
WITH RECURSIVE
v AS ({VERTICES_SQL}),
m AS (SELECT src, dst, false AS stay FROM links UNION ALL SELECT id, id, true FROM v),
s(k, id, hops, prev) AS (
  SELECT 0, id, 0, id FROM v WHERE id = {source} AND id IN (SELECT src FROM links)
  UNION ALL
  SELECT * FROM (
    SELECT s.k + 1 AS k, m.dst AS id,
           CASE WHEN stay THEN s.hops ELSE s.hops + 1 END AS h,
           CASE WHEN stay THEN s.prev ELSE s.id END AS p
    FROM s JOIN m ON m.src = s.id WHERE s.k < {rounds})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY h, p) = 1)
SELECT id, hops::INTEGER AS hops, prev FROM s WHERE k = {rounds}
"""


def ranks_after(rounds: int) -> str:
    """Undamped ranks after exactly ``rounds`` rounds: id, rank."""
    return f"""
WITH RECURSIVE
v AS ({VERTICES_SQL}),
m AS (SELECT src, dst, 1.0::DOUBLE AS f, count(*) OVER (PARTITION BY src) AS deg FROM links
      UNION ALL
      SELECT id, id, CASE WHEN id IN (SELECT src FROM links) THEN 0.0 ELSE 1.0 END, 1 FROM v),
r(k, id, rank) AS (
  SELECT 0, id, 1.0::DOUBLE / (SELECT count(*) FROM v) FROM v
  UNION ALL
  SELECT r.k + 1, m.dst, sum(m.f * r.rank / m.deg)
  FROM r JOIN m ON m.src = r.id WHERE r.k < {rounds} GROUP BY r.k, m.dst)
SELECT id, rank FROM r WHERE k = {rounds}
"""


BOUNDED_SHORTEST_PATHS_SQL = f"SELECT id, distance, prev FROM ({paths_after(3)})"

# Converged paths: more rounds than the longest shortest route on these tables need.
SHORTEST_PATHS_SQL = f"SELECT id, distance, prev FROM ({paths_after(80)})"

PAGERANK_SQL = ranks_after(10)

# Breadth-first hops: more rounds than the deepest vertex on these tables needs.
HOP_DISTANCES_SQL = hops_after(80)

INIT_RANKS_SQL = f"""
SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM ({VERTICES_SQL})) AS rank,
       id NOT IN (SELECT src FROM links) AS dangling
FROM ({VERTICES_SQL})
"""

ROUTE_REQUEST_VALIDATION_SQL = """
SELECT request_id,
  CASE WHEN source IS NULL OR max_hops < 0 THEN 'rejected'
       WHEN source NOT IN (SELECT src FROM links) THEN 'empty' ELSE 'ok' END AS status,
  CASE WHEN source IS NULL THEN 'missing_source'
       WHEN max_hops < 0 THEN 'negative_hops'
       WHEN source NOT IN (SELECT src FROM links) AND source NOT IN (SELECT dst FROM links) THEN 'unknown_source'
       WHEN source NOT IN (SELECT src FROM links) THEN 'dangling_source' END AS reason
FROM route_requests
"""

HUB_REACH_OVERLAP_SQL = """
WITH RECURSIVE reach(hub, id, hops) AS (
  SELECT DISTINCT src, src, 0 FROM links WHERE src BETWEEN 1 AND 16
  UNION SELECT hub, dst, hops + 1 FROM reach JOIN links ON src = id WHERE hops < 3
), reached AS (SELECT DISTINCT hub, id FROM reach),
shared AS (SELECT a.hub AS a, b.hub AS b, count(*) AS n FROM reached a JOIN reached b ON a.id = b.id AND a.hub < b.hub GROUP BY ALL)
SELECT x.hub AS hub_a, y.hub AS hub_b, coalesce(n, 0)::BIGINT AS shared
FROM range(1, 17) x(hub) JOIN range(1, 17) y(hub) ON x.hub < y.hub LEFT JOIN shared ON a = x.hub AND b = y.hub
"""

RESENT_EDGE_FILES_SQL = """
WITH texts AS (
  SELECT file, count(*)::BIGINT AS lines, list_sort(list(DISTINCT {'no': line_no, 'line': line})) AS content FROM edge_lines GROUP BY file
), firsts AS (SELECT content, min(file) AS copy_of FROM texts GROUP BY content)
SELECT file, copy_of, lines FROM texts JOIN firsts USING (content) WHERE file != copy_of
"""

BOUNDED_PATHS_SWEEP_SQL = f"""{path_states(10)}
SELECT k::INTEGER AS max_hops, count(*)::BIGINT AS reached, sum(distance)::BIGINT AS total_distance FROM s WHERE k > 0 GROUP BY k
"""

PATH_PROGRESS_SQL = f"""{path_states(80)},
rounds AS (SELECT k, count(*) AS reached, count(*) FILTER (hops = k) AS improved FROM s WHERE k > 0 GROUP BY k)
SELECT k::INTEGER AS round, reached::BIGINT AS reached, improved::BIGINT AS improved
FROM rounds WHERE k <= (SELECT min(k) FROM rounds WHERE improved = 0)
"""

STREAM_LINK_CHANGES_SQL = """
WITH latest AS (SELECT src, dst, weight FROM link_changes QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY change_id DESC) = 1)
SELECT src, dst, weight FROM links WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.src = links.src AND l.dst = links.dst)
UNION ALL SELECT src, dst, weight FROM latest WHERE weight IS NOT NULL
"""

TRIANGLE_COUNTS_SQL = """
WITH pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM links WHERE src <> dst),
triangles AS (SELECT x.a AS u, x.b AS v, y.b AS w FROM pairs x JOIN pairs y ON x.b = y.a JOIN pairs z ON z.a = x.a AND z.b = y.b),
corners AS (SELECT unnest([u, v, w]) AS id FROM triangles)
SELECT id, count(c.id)::BIGINT AS triangles FROM (SELECT src AS id FROM links UNION SELECT dst FROM links) LEFT JOIN corners c USING (id) GROUP BY id
"""

ALL = {
    "triangle_counts": TRIANGLE_COUNTS_SQL,
    "bounded_paths_sweep": BOUNDED_PATHS_SWEEP_SQL,
    "path_progress": PATH_PROGRESS_SQL,
    "stream_link_changes": STREAM_LINK_CHANGES_SQL,
    "hub_reach_overlap": HUB_REACH_OVERLAP_SQL,
    "vertices": VERTICES_SQL,
    "vertex_count": VERTEX_COUNT_SQL,
    "dangling_vertices": DANGLING_VERTICES_SQL,
    "root_vertices": ROOT_VERTICES_SQL,
    "out_degrees": OUT_DEGREES_SQL,
    "in_degrees": IN_DEGREES_SQL,
    "adjacency": ADJACENCY_SQL,
    "graph_profile": GRAPH_PROFILE_SQL,
    "parallel_edges": PARALLEL_EDGES_SQL,
    "out_degree_distribution": OUT_DEGREE_DISTRIBUTION_SQL,
    "top_out_degree": TOP_OUT_DEGREE_SQL,
    "edge_growth_by_day": EDGE_GROWTH_BY_DAY_SQL,
    "init_distances": INIT_DISTANCES_SQL,
    "clean_path_snapshot": CLEAN_PATH_SNAPSHOT_SQL,
    "reachable": REACHABLE_SQL,
    "bounded_shortest_paths": BOUNDED_SHORTEST_PATHS_SQL,
    "shortest_paths": SHORTEST_PATHS_SQL,
    "pagerank": PAGERANK_SQL,
    "hop_distances": HOP_DISTANCES_SQL,
    "init_ranks": INIT_RANKS_SQL,
    "route_request_validation": ROUTE_REQUEST_VALIDATION_SQL,
}
