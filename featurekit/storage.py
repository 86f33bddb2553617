"""Where jobs write their tables, and how lineage is cut.

Jobs that must leave a table behind (a deduplicated copy, a curated table, a
quarantine, a streaming sink) write under the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; a machine-local folder would lose data with its executor.  Only a
local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session, then from the SparkContext (its
    checkpoint folder).  In local mode, when neither names a folder, a new
    temporary folder is registered as the context's checkpoint folder.  On a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so jobs can write tables that survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featurekit-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/featurekit/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared root with
    the SparkContext when it has no checkpoint folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))


def materialize(df: DataFrame, spark: SparkSession, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh run folder and read it back.

    This cuts lineage with a durable table: a lost executor re-reads the
    files instead of recomputing the upstream plan.
    """
    path = f"{run_folder(spark, job)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stable(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (reliably, under the shared checkpoint folder).

    Used where one input feeds several actions, such as a count that sizes
    tiles and the join that follows: the upstream plan runs once, and a lost
    executor re-reads the checkpoint instead of recomputing it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
