"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and returns documents with all their columns; the last
returns the packed pieces. Every stage's result is written as Parquet and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from edgeloom.llm import packing, quality, shingles, toxicity
from edgeloom.llm.common import table
from edgeloom.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    model = toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; doubtful ones stay."""
    model = quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return quality.with_quality(docs, model, "_quality").where("_quality >= 0.3").drop("_quality")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 of 100 five-word runs."""
    return shingles.one_of_each(docs, 5, 80)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality classifier", of_good_quality),
    ("n-gram Jaccard join", without_near_copies),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
