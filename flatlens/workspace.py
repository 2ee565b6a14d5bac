"""Where jobs keep their tables, staging areas and streaming checkpoints.

Jobs that write take explicit paths.  The report jobs in ``flatlens.plans``
need a place of their own; they use a folder under the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), which every executor can
reach.  Only a local session without that setting gets a private folder,
and only then is the setting filled in.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to delete the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set for local sessions if missing."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="flatlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint directory."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/flatlens/{name}/{uuid.uuid4().hex}"


def stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint directory and read it from there.

    Used where a job reads an intermediate result more than once: the
    result is computed a single time, its lineage is cut, and a lost
    executor's share is re-read from the shared folder rather than
    recomputed from the sources.  Later steps read only the columns they use.
    What Spark shuffled to get the result is deleted with the write, so a job of many
    steps takes the disk of its largest one, not of all.
    """
    folder = job_folder(spark, "staged")
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
