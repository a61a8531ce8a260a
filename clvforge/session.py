"""Session helpers: building a session for command-line runs and keeping
intermediate results that several jobs reuse."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "clvforge",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster, leave ``master`` unset so that spark-submit decides; the
    shuffle partition count then stays with the cluster's settings unless given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set.

    Meant for tests and single-machine runs: on a cluster the folder comes from
    ``spark.checkpoint.dir``.
    """
    existing = checkpoint_dir(spark)
    if existing:
        return existing
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def keep(df: DataFrame, eager: bool = False) -> DataFrame:
    """Keep a DataFrame that several later jobs read.

    With a checkpoint folder the rows are written there, which cuts the lineage
    so that a lost executor does not send the work back to the source scan.
    Without one the rows are cached in memory and on local disk (filled at
    once when ``eager``).
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        kept.count()
    return kept


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    read it back.

    Like a checkpoint this cuts the lineage, and a Parquet read also starts
    with no inferred constraints. A checkpoint keeps the constraints of the
    plan it came from, so an iteration that joins a table with itself would
    see them double every round. Single-machine runs without a checkpoint
    folder write to a fresh local temporary folder; elsewhere the rows are
    kept with ``keep``.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            return keep(df, eager=True)
        root = tempfile.mkdtemp(prefix="clvforge-written-")
    path = f"{root.rstrip('/')}/clvforge-{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
