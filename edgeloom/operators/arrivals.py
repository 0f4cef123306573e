"""Earliest arrivals along edges that can only be used at their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.edges import layout_edges, pinned_plan
from edgeloom.operators.paths import VertexState
from edgeloom.session import RoundStore

#: Before every time: the source may set out whenever an edge allows it.
ANY_TIME = -(2**63)


def earliest_arrivals(spark: SparkSession, edges: DataFrame, source: int) -> DataFrame:
    """(``id``, ``arrived_at``): when something from ``source`` can first have come to each other vertex it reaches.

    ``edges`` holds ``src``, ``dst`` and ``observed_at``. Along a route this
    time never falls; edges of equal time may follow each other, and edges
    without one are left out. Arriving earlier never closes a way, so each
    vertex keeps its earliest arrival alone, and a round passes on only those
    that the last one changed.
    """
    timed = edges.where(F.col("observed_at").isNotNull()).select("src", "dst", F.unix_micros("observed_at").alias("at"))
    start = spark.range(1).select(F.lit(source).cast("long").alias("id"), F.struct(F.lit(ANY_TIME).cast("long").alias("distance")).alias("best"))
    with pinned_plan(spark):
        layout, store = layout_edges(spark, timed, ("at",)), RoundStore()
        try:
            state = VertexState(store, start.repartition(layout.partitions, "id"), ())
            changed, improved = state.tables[0], 1
            while improved:
                usable = layout.join_state(changed).where(F.col("at") >= F.col("distance"))
                offers = usable.groupBy(F.col("dst").alias("id")).agg(F.struct(F.min("at").alias("distance")).alias("best"))
                changed, found = state.change(offers, False, [])
                improved = found["improved"]
            final = state.fold()
            state.release()
        finally:
            store.release()
            layout.release()
    return final.where(F.col("id") != source).select("id", F.timestamp_micros("distance").alias("arrived_at"))
