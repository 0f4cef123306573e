"""Graph construction and profiling over a flat edge table.

Any DataFrame with ``src`` and ``dst`` (and ``weight`` where costs matter) is
a graph. Vertices exist only as edge endpoints. Every operator here is one
declarative plan: aggregations are partial before their shuffle, so a hub
holding a third of all edges is pre-counted inside each map task instead of
being shipped row by row to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def endpoint_rows(edges: DataFrame) -> DataFrame:
    """Both endpoints of every edge row: (id, as_src, as_dst)."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("as_src"), F.lit(0).alias("as_dst")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("as_src"), F.lit(1).alias("as_dst")),
            )
        ).alias("e")
    ).select("e.*")


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """One row per vertex: id, out_degree, in_degree (edge rows, repeats counted)."""
    return endpoint_rows(edges).groupBy("id").agg(
        F.sum("as_src").cast("long").alias("out_degree"),
        F.sum("as_dst").cast("long").alias("in_degree"),
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct union of sources and destinations."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: n, the exact number of vertices."""
    return vertices(edges).agg(F.count(F.lit(1)).cast("long").alias("n"))


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Destinations that are never a source (one partial aggregate over both endpoints)."""
    return vertex_degrees(edges).where(F.col("out_degree") == 0).select("id")


def root_vertices(edges: DataFrame) -> DataFrame:
    """Sources that are never a destination, with their out-degree."""
    return vertex_degrees(edges).where(F.col("in_degree") == 0).select("id", "out_degree")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Out-edge count per vertex, 0 for dangling vertices."""
    return vertex_degrees(edges).select("id", "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """In-edge count per vertex, 0 for vertices that are never a destination."""
    return vertex_degrees(edges).select("id", "in_degree")


def adjacency(edges: DataFrame) -> DataFrame:
    """Destinations per vertex, duplicates kept and sorted; [] for dangling vertices.

    Each edge contributes its destination to its source's list and an empty
    entry to its destination, so one grouping yields every vertex, dangling
    ones with an empty list. A vertex's list is one row, so a hub's list is as
    long as its out-degree; the iterative operators never build lists and work
    on flat edges instead.
    """
    entries = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("to")),
                F.struct(F.col("dst").alias("id"), F.lit(None).cast("long").alias("to")),
            )
        ).alias("e")
    ).select("e.*")
    return entries.groupBy("id").agg(F.sort_array(F.collect_list("to")).alias("neighbors"))


def weighted_adjacency(edges: DataFrame) -> DataFrame:
    """(dst, weight) pairs per source, duplicates kept, sorted by dst then weight."""
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("neighbors")
    )


def graph_profile(edges: DataFrame) -> DataFrame:
    """One-row profile: sizes, dangling and root vertices, loops, repeats, weights.

    Each part is its own partial aggregate; the one-row parts are stacked and
    folded by a final aggregate, so no part is joined to another.
    """
    parts = [
        edges.agg(
            F.count(F.lit(1)).cast("long").alias("edges"),
            F.count_if(F.col("src") == F.col("dst")).cast("long").alias("self_loops"),
            F.count_if(F.col("weight") == 0).cast("long").alias("zero_weight"),
            F.min("weight").cast("long").alias("min_weight"),
            F.max("weight").cast("long").alias("max_weight"),
        ),
        vertex_degrees(edges).agg(
            F.count(F.lit(1)).cast("long").alias("vertices"),
            F.count_if(F.col("out_degree") == 0).cast("long").alias("dangling"),
            F.count_if(F.col("in_degree") == 0).cast("long").alias("roots"),
        ),
        edges.groupBy("src", "dst").count().agg(F.count(F.lit(1)).cast("long").alias("pairs")),
        # distinct() treats NULL observed_at values as equal, as a whole-row match should.
        edges.distinct().agg(F.count(F.lit(1)).cast("long").alias("distinct_rows")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    folded = stacked.agg(
        *[F.max(name).alias(name) for name in
          ("edges", "self_loops", "zero_weight", "vertices", "dangling", "roots", "pairs", "distinct_rows")],
        F.min("min_weight").alias("min_weight"),
        F.max("max_weight").alias("max_weight"),
    )
    return folded.select(
        "edges",
        "vertices",
        "dangling",
        "roots",
        "self_loops",
        (F.col("edges") - F.col("pairs")).alias("extra_parallel"),
        (F.col("edges") - F.col("distinct_rows")).alias("repeated_rows"),
        "zero_weight",
        "min_weight",
        "max_weight",
    )


def parallel_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) pairs joined by two or more edge rows, with counts and weight range."""
    return (
        edges.groupBy("src", "dst")
        .agg(
            F.count(F.lit(1)).cast("long").alias("edges"),
            F.count_distinct("weight").cast("long").alias("distinct_weights"),
            F.min("weight").cast("long").alias("min_weight"),
            F.max("weight").cast("long").alias("max_weight"),
        )
        .where(F.col("edges") >= 2)
    )


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """How many vertices have each out-degree, zero included."""
    return (
        out_degrees(edges)
        .groupBy("out_degree")
        .agg(F.count(F.lit(1)).cast("long").alias("vertices"))
    )


def top_out_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vertices with the most out-edges, with their share of all rows."""
    counts = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("long").alias("out_degree"))
    top = counts.orderBy(F.col("out_degree").desc(), F.col("id").asc()).limit(k)
    total = edges.agg(F.count(F.lit(1)).cast("long").alias("out_degree")).select(
        F.lit(None).cast("long").alias("id"), "out_degree", F.lit(True).alias("is_total")
    )
    # k + 1 rows: the window needs no partitioning.
    rows = top.select("id", "out_degree", F.lit(False).alias("is_total")).unionByName(total)
    whole = Window.partitionBy()
    ordered = Window.partitionBy("is_total").orderBy(F.col("out_degree").desc(), F.col("id").asc())
    return (
        rows.withColumn("total", F.max(F.when(F.col("is_total"), F.col("out_degree"))).over(whole))
        .withColumn("position", F.row_number().over(ordered).cast("int"))
        .where(~F.col("is_total"))
        .select("position", "id", "out_degree", (F.col("out_degree") / F.col("total")).alias("share"))
    )


def edge_growth_by_day(edges: DataFrame) -> DataFrame:
    """Per UTC day of ``observed_at``: edges observed, and vertices first seen that day.

    Rows without an observation time are left out. A vertex counts on the
    first day any of its edges (as source or destination) was observed.
    """
    timed = edges.where(F.col("observed_at").isNotNull()).select(
        "src", "dst", F.date_from_unix_date(F.floor(F.unix_seconds("observed_at") / 86400).cast("int")).alias("day")
    )
    per_day = timed.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("edges"))
    first_seen = (
        timed.select(F.explode(F.array("src", "dst")).alias("id"), "day")
        .groupBy("id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).cast("long").alias("new_vertices"))
    )
    return per_day.join(first_seen, "day", "left_outer").select(
        "day", "edges", F.coalesce("new_vertices", F.lit(0)).cast("long").alias("new_vertices")
    )
