"""Edge tables laid out for iterative rounds.

Every round of shortest paths or PageRank joins vertex state to the edges on
``state.id = edges.src``. The edges are read once, split by source degree and
cached:

* edges of ordinary sources are hash-partitioned on ``src`` into the run's
  partition count and sorted within each partition, so a state table that is
  hash-partitioned on ``id`` joins them with no shuffle on either side;
* edges of hot sources (more out-edges than one partition's fair share) are
  spread evenly over all partitions and joined to a broadcast of the hot
  sources' state. A hub holding a third of all edges therefore becomes a third
  of every task rather than one straggler task.

The hot set is provably small: fewer than ``partitions`` sources can each hold
more than ``edges / partitions`` rows, so broadcasting their state is bounded
by the partition count, not by the data.
"""

from __future__ import annotations

import contextlib
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.session import partitions as session_partitions


@contextlib.contextmanager
def pinned_plan(spark: SparkSession):
    """Plan the rounds of an iterative job with fixed partitioning.

    Adaptive execution re-plans exchanges at run time and so drops the hash
    partitioning of checkpointed state; with it off, the state, the offers and
    the cached edges stay co-partitioned across rounds. Automatic broadcasts
    are switched off as well, because size estimates of checkpointed state are
    unreliable: every broadcast inside the loop is an explicit hint on a side
    whose row count was checked. Checkpoints hand on the filters of all earlier
    rounds as constraints, which planning would combine ever more slowly, so
    these are off too. The shuffle partition count is set to the
    run's partition count by :func:`layout_edges`, so every exchange of the
    loop lines up with the cached edges. The previous settings are restored
    on exit.
    """
    keys = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    # The loop's partition count is pinned later by layout_edges; restore it too.
    saved = {key: spark.conf.get(key, None) for key in [*keys, "spark.sql.shuffle.partitions"]}
    for key, value in keys.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Edge rows per partition a round is sized for (about 25 MB of cached edges, several times that once sorted and joined).
EDGE_ROWS_PER_PARTITION = 1_000_000


def run_partitions(spark: SparkSession, edge_count: int) -> int:
    """Partitions for one run: enough for the edges, at least the cluster's
    parallelism or the session's shuffle partition count, whichever is less."""
    wanted = math.ceil(edge_count / EDGE_ROWS_PER_PARTITION)
    floor = spark.sparkContext.defaultParallelism
    return max(1, wanted, min(session_partitions(spark), floor))


@dataclass
class EdgeLayout:
    """Edges split into co-partitioned ordinary edges and evenly spread hot edges."""

    spark: SparkSession
    partitions: int
    cold: DataFrame
    hot: DataFrame | None
    hot_ids: DataFrame | None
    edge_count: int
    _cached: list = field(default_factory=list)
    degrees: DataFrame | None = None
    source_count: int = 0
    any_negative: bool = False

    def join_state(self, state: DataFrame, state_key: str = "id", broadcast_hot: bool = True, how: str = "inner") -> DataFrame:
        """Join state rows to the out-edges of their vertex.

        ``state`` must be hash-partitioned on ``state_key`` into
        ``self.partitions`` partitions for the ordinary edges to join without
        a shuffle. The result has the state's columns plus ``dst`` and
        ``weight`` for every matching edge row.

        With one state row per vertex the hot sources' rows are fewer than
        partitions. If there may be very many, as when thousands of searches
        run side by side, ``broadcast_hot=False`` shuffles them instead: each
        goes once to every slice of its source's edges. With ``how="left"``
        rows without an ordinary edge stay, those of hot sources too, with a
        NULL ``dst``.
        """
        cold = state.join(
            self.cold, state[state_key] == self.cold["src"], how
        ).drop("src")
        if self.hot is None:
            return cold
        hot_state = state.join(
            F.broadcast(self.hot_ids), state[state_key] == self.hot_ids["hot_id"], "left_semi"
        )
        here = hot_state[state_key] == self.hot["src"]
        if broadcast_hot:
            hot = F.broadcast(hot_state).join(self.hot, here, "inner")
        else:
            sliced = hot_state.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(self.partitions - 1))))
            hot = sliced.join(self.hot, (sliced[state_key] == self.hot["src"]) & (sliced["_slice"] == self.hot["slice"]), "inner").drop("_slice")
        hot = hot.drop("src", "slice")
        return cold.unionByName(hot)

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def layout_edges(
    spark: SparkSession,
    edges: DataFrame,
    columns: tuple[str, ...] = ("weight",),
    hot_limit: int | None = None,
    partitions: int | None = None,
    keep_degrees: bool = False,
) -> EdgeLayout:
    """Cache ``edges`` (``src``, ``dst`` and ``columns``) in the round layout.

    ``hot_limit`` is the out-degree above which a source counts as hot; by
    default it is one partition's fair share of all edge rows. Call inside
    :func:`pinned_plan` so the cached partitioning is visible to later joins.
    With ``keep_degrees`` the cached (src, out_degree) table stays available
    as ``degrees`` until :meth:`EdgeLayout.release`.
    """
    flat = edges.select("src", "dst", *columns)
    # One pass gives the out-degrees; the edge count and the largest degree
    # come from the small cached degree table, not from another scan.
    least = F.min("weight") if "weight" in columns else F.lit(0)
    degrees = flat.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"), least.alias("least"))
    degrees.persist(StorageLevel.MEMORY_AND_DISK)
    totals = degrees.agg(F.sum("out_degree").alias("edges"), F.max("out_degree").alias("top"), F.count("src").alias("sources"), F.min("least").alias("least")).first()
    edge_count = int(totals["edges"] or 0)
    parts = partitions or run_partitions(spark, edge_count)
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    limit = hot_limit if hot_limit is not None else max(math.ceil(edge_count / parts), 1)
    cached: list = []
    hot = None
    hot_ids = None
    cold_source = flat
    if (totals["top"] or 0) > limit:
        # Fewer than edge_count / limit sources can exceed the limit: a proven size bound.
        hot_ids = degrees.where(F.col("out_degree") > limit).select(F.col("src").alias("hot_id"))
        hot_ids.persist(StorageLevel.MEMORY_AND_DISK)
        hot_ids.count()
        cached.append(hot_ids)
        tagged = flat.join(F.broadcast(hot_ids), flat["src"] == hot_ids["hot_id"], "left_outer")
        cold_source = tagged.where(F.col("hot_id").isNull()).drop("hot_id")
        hot = tagged.where(F.col("hot_id").isNotNull()).drop("hot_id")
        hot = hot.withColumn("slice", F.pmod(F.xxhash64("dst", *columns), F.lit(parts)).cast("int")).repartition(parts)
        hot.persist(StorageLevel.MEMORY_AND_DISK)
        hot.count()
        cached.append(hot)
    cold = cold_source.repartition(parts, "src").sortWithinPartitions("src")
    cold.persist(StorageLevel.MEMORY_AND_DISK)
    cold.count()
    cached.append(cold)
    if keep_degrees:
        cached.append(degrees)
    else:
        degrees.unpersist()
    return EdgeLayout(spark, parts, cold, hot, hot_ids, edge_count, cached, degrees.drop("least") if keep_degrees else None,
                      int(totals["sources"]), (totals["least"] or 0) < 0)
