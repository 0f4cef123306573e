"""Session helpers: shared work folders, lineage cuts and partition counts.

Iterative graph jobs run one Spark job per round. Each round's state is cut
from its lineage with a reliable ``checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``, so a lost executor costs at most one round
of recomputation and the plan stays the same size however many rounds run.
"""

from __future__ import annotations

import contextlib
import math
import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session. Only a local-mode session without one gets a
    fresh private folder, as in tests; a cluster session must name a shared
    folder, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative graph jobs need a "
                "shared folder to cut lineage between rounds"
            )
        configured = tempfile.mkdtemp(prefix="edgeloom-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return _join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    The copy has no lineage behind it, survives lost executors, and carries no
    partitioning, so adaptive execution may split its hot keys in later joins.
    """
    spark = df.sparkSession
    path = work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def partitions(spark: SparkSession) -> int:
    """The partition count shared by every keyed table of one run.

    State, offers and edges all hash-partition on the vertex id into this many
    partitions, so joins between them need no further shuffle.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Rows of the edge table for each partition of a shuffle.
SHUFFLED_ROWS = 1_000_000


@contextlib.contextmanager
def sized_shuffles(edges: DataFrame):
    """Plan shuffles with enough partitions for the rows of ``edges``, so that a task's memory doesn't grow with them.

    The session's own count is the least, and is restored on exit. Results must
    be stored inside, since a plan takes its partition count when it runs.
    """
    spark, key = edges.sparkSession, "spark.sql.shuffle.partitions"
    before = partitions(spark)
    spark.conf.set(key, str(max(before, math.ceil(edges.count() / SHUFFLED_ROWS))))
    try:
        yield
    finally:
        spark.conf.set(key, str(before))


class RoundStore:
    """Materialises the state of each round of an iterative job.

    Each round's state is computed and written as a reliable checkpoint in a
    single job, with the round's metrics observed by that same job. The next
    round reads the checkpoint files, so the plan
    stays one round deep, a lost executor costs at most one round, and the
    state may be referenced twice in one plan (as the rows to keep and as the
    frontier that sends offers) without either reference recomputing it.
    With adaptive execution off the checkpoint keeps the hash partitioning.
    """

    def __init__(self) -> None:
        self._cached: list[DataFrame] = []

    def keep(self, df: DataFrame, metrics: list | None = None):
        """Checkpoint ``df``; returns the checkpointed copy and the observed metrics."""
        observation = Observation(f"round-{uuid.uuid4().hex[:12]}")
        columns = list(metrics or []) or [F.count(F.lit(1)).alias("rows")]
        kept = df.observe(observation, *columns).checkpoint(eager=True)
        return kept, observation.get

    def cache(self, kept: DataFrame) -> DataFrame:
        """Also hold a copy that :meth:`keep` returned in memory, for rounds that read it again and again.

        Reading its rows from there costs a fraction of reading the files, which
        remain for executors that are lost. :meth:`release` frees the memory.
        """
        self._cached.append(kept.persist(StorageLevel.MEMORY_AND_DISK))
        return kept

    def release(self) -> None:
        for kept in self._cached:
            kept.unpersist()
        self._cached.clear()

    def drop(self, kept: DataFrame) -> None:
        """Delete the files of a copy that :meth:`keep` returned, once nothing reads it any more."""
        kept.unpersist()
        written = kept._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        if written.isDefined():
            context = kept.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(written.get())
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out evenly, without the partitioning of its checkpoint or join.

    A join then shuffles both of its sides, which adaptive execution needs to
    split the rows of a hot key over several tasks. Meant for vertex tables,
    which are small beside the edges they are joined to.
    """
    return df.repartition(partitions(df.sparkSession))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a reliable checkpoint and return the copy.

    The copy has no lineage behind it. With adaptive execution off the hash
    partitioning of ``df`` is kept, so later joins on the key need no shuffle
    of this side.
    """
    return df.checkpoint(eager=True)
