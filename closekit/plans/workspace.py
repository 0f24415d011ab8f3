"""Shared storage for checkpoints and job outputs.

Lineage is cut with reliable checkpoints or written tables in the shared folder
the cluster names in spark.checkpoint.dir, so a lost executor never forces a
recomputation from the raw extracts.  No machine-local folder is used.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when neither the SparkContext nor spark.checkpoint.dir names a shared folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering it with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint df to the shared checkpoint folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder.

    The folder named by spark.checkpoint.dir is used, or else the SparkContext's
    checkpoint folder when only that was set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        root = checkpoint_root(spark)
    return os.path.join(root, "closekit-runs", f"{label}-{uuid.uuid4().hex[:12]}")


def stage_table(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write df as Parquet in a fresh folder under the shared checkpoint folder and read it back.

    A written table cuts the lineage like a reliable checkpoint, but stays columnar,
    so the validations and writes that follow scan only the columns they need.
    """
    spark = df.sparkSession
    path = os.path.join(job_folder(spark, label), "table")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    return staged.select(*df.columns)
