"""Vertices without a least distance: those that a negative cycle makes cheaper without end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.paths import NegativeCycleError, predecessor_circles, run_rounds, source_state
from edgeloom.operators.pointers import climb
from edgeloom.session import stored

#: Wide enough for any sum of 64-bit weights along a path.
WIDE = "decimal(38,0)"


def endless_distances(spark: SparkSession, edges: DataFrame, source: int) -> tuple[DataFrame, DataFrame | None]:
    """(``id``) of every vertex on, or reachable from, a negative cycle that ``source`` reaches, and one such cycle.

    Paths run until their predecessors form circles. These and all that they
    lead to are endless. No walk to another vertex passes them, so they are
    taken out, and the paths run again on the rest until they converge.
    The cycle has one row per vertex in the order of its edges (``position``,
    ``id``, the ``weight`` of the edge that leads there, and their ``total``), or is None.
    """
    left = stored(edges.select("src", "dst", F.col("weight").cast(WIDE).alias("weight")), "signed-edges")
    endless, proof = None, None
    while True:
        start = source_state(left, source).withColumn("distance", F.col("distance").cast(WIDE))
        try:
            run_rounds(spark, left, start, from_source=True)
        except NegativeCycleError as found:
            circles = stored(predecessor_circles(found.state), "circles")
            if proof is None:
                proof = stored(one_cycle(found.state, circles, left), "cycle")
            begin = circles.select("id", F.lit(0).cast("long").alias("distance"), F.lit(0).alias("hops"), F.col("id").alias("prev"))
            steps = left.select("src", "dst", F.lit(0).cast("long").alias("weight"))
            reached = stored(run_rounds(spark, steps, begin).state.select("id"), "endless")
            endless = reached if endless is None else endless.unionByName(reached)
            left = stored(left.join(reached, F.col("dst") == F.col("id"), "left_anti").join(reached, F.col("src") == F.col("id"), "left_anti"), "signed-edges")
        else:
            return (endless if endless is not None else spark.createDataFrame([], "id long")), proof


def one_cycle(state: DataFrame, circles: DataFrame, edges: DataFrame) -> DataFrame:
    """The circle of predecessors that holds the smallest id, starting there."""
    first = circles.agg(F.min("id")).first()[0]
    on_circle = state.join(circles, "id", "left_semi").select("id", "prev")
    steps = climb(on_circle.select("id", F.when(F.col("id") != first, F.col("prev")).alias("up"))).where("not open").select("id", F.col("steps").alias("position"))
    weights = edges.groupBy(F.col("src").alias("prev"), F.col("dst").alias("id")).agg(F.min("weight").alias("weight"))
    rows = stored(steps.join(on_circle, "id").join(weights, ["prev", "id"]).select("position", "id", "weight"), "cycle-edges")
    return rows.withColumn("total", F.lit(rows.agg(F.sum("weight")).first()[0]))
