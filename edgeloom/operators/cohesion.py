"""How closely vertices hang together: strong components, the parts where rank ends up, and triangles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import vertices
from edgeloom.operators.paths import run_rounds
from edgeloom.session import spread, stored


def _searched(spark: SparkSession, edges: DataFrame, starts: DataFrame, weight: int) -> DataFrame:
    """(``id``, ``least``): the least value that reaches each vertex from ``starts`` (``id``, ``value``), growing by ``weight`` an edge."""
    begin = starts.select("id", F.col("value").alias("distance"), F.lit(0).alias("hops"), F.col("id").alias("prev"))
    run = run_rounds(spark, edges.select("src", "dst", F.lit(weight).cast("long").alias("weight")), begin)
    return run.state.select("id", F.col("distance").alias("least"))


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those that lie on no cycle because nothing leads to their source or away from their end.

    Each pass peels off one layer, so passes stop once they find less than a
    tenth of the edges; a long chain is left to the searches.
    """
    count = edges.count()
    while count:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = stored(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), "cyclic-edges")
        before, count = count, edges.count()
        if 10 * (before - count) < before:
            break
    return edges


def strong_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every vertex of ``edges`` (``src``, ``dst``); vertices of a component reach each other, and its smallest id names it.

    Every vertex takes the smallest id that reaches it as its colour. A vertex
    whose colour is its own id then forms a component with all that lead back
    to it within the colour. These leave, as do edges between colours, and the
    rest is coloured again. All colours are searched at once.
    """
    edges = edges.select("src", "dst")
    left = _trimmed(stored(edges.where("src != dst").distinct(), "cyclic-edges"))
    found = None
    while not left.isEmpty():
        colours = stored(_searched(spark, left, vertices(left).select("id", F.col("id").alias("value")), 0), "colours")
        of_src, of_dst = (spread(colours).select(F.col("id").alias(end), F.col("least").alias(f"{end}_colour")) for end in ("src", "dst"))
        within = stored(left.join(of_src, "src").join(of_dst, "dst").where("src_colour = dst_colour").select("src", "dst"), "coloured-edges")
        back = within.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        members = _searched(spark, back, colours.where("id = least").select("id", F.lit(0).cast("long").alias("value")), 0).select("id")
        members = stored(members.join(colours, "id").select("id", F.col("least").alias("component")), "strong-components")
        found = members if found is None else found.unionByName(members)
        outside = within.join(members, F.col("src") == F.col("id"), "left_anti").join(members, F.col("dst") == F.col("id"), "left_anti")
        left = _trimmed(stored(outside, "cyclic-edges"))
    if found is None:
        return vertices(edges).select("id", F.col("id").alias("component"))
    return vertices(edges).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def rank_cycles(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(``component``, ``vertices``, ``period``) for each strong component that no edge leaves, where undamped rank ends up.

    Take each vertex's fewest edges from the component's smallest id. The
    period is the greatest common divisor of how far each edge is from leading
    one step further. Ranks settle where it is 1 and can swing for ever
    elsewhere. A vertex without an out-edge keeps its rank, so its period is 1.
    """
    edges = edges.select("src", "dst").distinct()
    parts = stored(strong_components(spark, edges), "strong-components")
    of_src, of_dst = (spread(parts).select(F.col("id").alias(end), F.col("component").alias(f"{end}_part")) for end in ("src", "dst"))
    placed = stored(edges.join(of_src, "src").join(of_dst, "dst"), "placed-edges")
    leaving = placed.where("src_part != dst_part").select(F.col("src_part").alias("component")).distinct()
    closed = stored(parts.groupBy("component").agg(F.count("*").alias("vertices")).join(leaving, "component", "left_anti"), "closed-parts")
    inside = stored(placed.where("src_part = dst_part").withColumnRenamed("src_part", "component").join(closed, "component", "left_semi").select("component", "src", "dst"), "closed-edges")
    levels = stored(_searched(spark, inside, closed.select(F.col("component").alias("id"), F.lit(0).cast("long").alias("value")), 1), "levels")
    from_level, to_level = (spread(levels).select(F.col("id").alias(end), F.col("least").alias(f"{end}_level")) for end in ("src", "dst"))
    off = F.abs(F.col("src_level") + 1 - F.col("dst_level")).alias("off")
    # no more differences than levels are left of a part before they meet in one task
    differences = inside.join(from_level, "src").join(to_level, "dst").select("component", off).distinct()

    @F.pandas_udf("long")
    def common_divisor(values: pd.Series) -> int:
        return int(np.gcd.reduce(values.to_numpy()))

    periods = differences.groupBy("component").agg(common_divisor("off").alias("period"))
    return closed.join(periods, "component", "left").select("component", "vertices", F.coalesce("period", F.lit(1).cast("long")).alias("period"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(``id``, ``triangles``) for every vertex: the sets of three vertices, all joined by edges of any direction, that hold it.

    Each pair of neighbours is kept at the end with fewer neighbours. So a list
    is never longer than the root of twice the number of pairs, a hub's
    included, and a triangle is found once, from its end with the fewest.
    """
    pairs = stored(edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(), "neighbours")
    degrees = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree")), "neighbour-counts")
    ends = [degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"of_{end}")) for end in ("a", "b")]
    ranked = pairs.join(ends[0], "a").join(ends[1], "b")
    pointed = ranked.select(F.least("of_a", "of_b").alias("low"), F.greatest("of_a", "of_b").alias("high"))
    lists = pointed.groupBy(F.col("low.id").alias("id")).agg(F.array_sort(F.collect_list("high")).getField("id").alias("higher"))
    lists = stored(lists, "neighbour-lists")
    # only those after the second vertex can complete a triangle with it
    seconds = lists.select("id", "higher", F.posexplode("higher").alias("at", "second")).where(F.col("at") + 1 < F.size("higher"))
    seconds = seconds.select("id", "second", F.expr("slice(higher, at + 2, size(higher))").alias("rest"))
    thirds = seconds.join(lists.select(F.col("id").alias("second"), "higher"), "second")
    common = thirds.select("id", "second", F.array_intersect("rest", "higher").alias("third")).where(F.size("third") > 0)
    one = F.lit(1).cast("long").alias("n")
    size = F.size("third").cast("long").alias("n")
    both = F.array(F.struct("id", size), F.struct(F.col("second").alias("id"), size))
    corners = common.select(F.explode(F.concat(both, F.transform("third", lambda v: F.struct(v.alias("id"), one)))).alias("corner"))
    counts = corners.groupBy("corner.id").agg(F.sum("corner.n").alias("triangles"))
    return vertices(edges).join(counts, "id", "left").select("id", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"))
