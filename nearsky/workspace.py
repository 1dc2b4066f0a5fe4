"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="nearsky-")
    shared_dir = shared_dir.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique staging path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared directory and read it back."""
    path = new_staging_path(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
