"""Connected components of links between ids, and of a whole graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import vertices
from edgeloom.session import sized_shuffles, stored


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id of ``links`` (``a``, ``b``); the component is its smallest id.

    Each round links all neighbours of an id to the smallest one, first its
    larger neighbours, then its smaller ones, until every component is a star.
    A round's links are stored, so a lost executor costs one round at most,
    and the smallest neighbours are stored before they are joined, so that an
    id with very many links is split over tasks.
    """
    kept = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = kept.union(kept.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        kept = stored(larger, "links")
        least = stored(kept.groupBy("a").agg(F.min("b").alias("m")), "least")
        smaller = kept.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        kept = stored(smaller.union(least).distinct(), "links")
    return kept.select(F.col("a").alias("id"), F.col("b").alias("component")).union(kept.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every vertex; edges join both ways and the component is its smallest id.

    A vertex that has only self-loops is its own component.
    """
    with sized_shuffles(edges):
        found = components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
        named = vertices(edges).join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
        return stored(named, "connected-components")
