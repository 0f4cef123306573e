"""Follows pointers from row to row in a number of steps that doubles each time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.session import stored


def climb(pointers: DataFrame) -> DataFrame:
    """Where the pointers of each row end: ``id``, ``top``, ``steps``, ``open``.

    ``pointers`` has one row per ``id`` with the id ``up`` that it points to, or
    NULL for a root. ``top`` is the root that a row ends at, itself if it is one,
    after ``steps`` pointers. Rows that lead into a circle stay ``open``, and
    their ``top`` lies on that circle; every vertex of a circle is the top of one.
    """
    is_root = F.col("up").isNull()
    rows = stored(pointers.select("id", F.coalesce("up", "id").alias("top"), F.when(is_root, 0).otherwise(1).cast("long").alias("steps"), (~is_root).alias("open")), "pointers")
    total, followed = rows.count(), 1
    while followed <= total and not rows.where("open").isEmpty():
        ups = rows.select(F.col("id").alias("_id"), F.col("top").alias("_top"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        further = rows.where("open").join(ups, F.col("top") == F.col("_id"), "left").select(
            "id", F.coalesce("_top", "top").alias("top"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.coalesce("_open", F.lit(False)).alias("open"))
        rows = stored(further.unionByName(rows.where("not open")), "pointers")
        followed *= 2
    return rows
