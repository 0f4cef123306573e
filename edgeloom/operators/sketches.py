"""Approximate graph statistics with bounded memory.

* vertex count: HyperLogLog++ (``approx_count_distinct``) over both
  endpoints, one partial sketch per task;
* out-degree quantiles: Greenwald-Khanna summaries (``percentile_approx``);
* in-degree heavy hitters: Misra-Gries summaries. Each task streams its
  Arrow batches through a summary of at most ``k`` counters; summaries are
  merged by a grouped sum. The merged count of a vertex undercounts its true
  in-degree by at most E / (k + 1), so with ``k = 4 / share`` every vertex
  holding at least ``share`` of all edges is found and none below half of it
  is reported.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: n_estimate, the approximate number of distinct endpoints."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_estimate"))


def approx_out_degree_quantiles(degrees: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                                accuracy: int = 10000) -> DataFrame:
    """One row per q: q, out_degree, from a rank-error-bounded summary of ``degrees.out_degree``."""
    qs = [float(q) for q in quantiles]
    summary = degrees.agg(F.percentile_approx("out_degree", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("out_degree"))
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.out_degree").cast("long").alias("out_degree")
    )


def _misra_gries(k: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["id"].value_counts(), fill_value=0)
            if len(counts) > k:
                # Subtract the (k+1)-th largest count and drop what falls to zero or below.
                cut = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({"id": counts.index.astype("int64"), "count": counts.to_numpy().astype("int64")})

    return summarise


def approx_in_degree_heavy_hitters(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """id, in_degree_estimate for vertices receiving about ``share`` of all edge rows or more.

    Every vertex with in-degree >= share * E appears; none below share/2 * E
    does; each estimate is within share/4 * E of the truth (never above it).
    """
    k = int(math.ceil(4.0 / share))
    total = edges.agg(F.count(F.lit(1)).cast("double")).scalar()
    summaries = edges.select(F.col("dst").alias("id")).mapInPandas(_misra_gries(k), "id long, count long")
    merged = summaries.groupBy("id").agg(F.sum("count").cast("long").alias("in_degree_estimate"))
    return merged.where(F.col("in_degree_estimate") >= F.lit(0.75 * share) * total)
