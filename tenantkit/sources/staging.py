"""Intermediate tables on the storage that all nodes of a cluster share.

An operator that needs a result twice, or wants its lineage cut, writes the
result below the session's ``spark.checkpoint.dir`` and reads it back. Lost
executors then cost no more than their running tasks, and Spark knows the size
of the result when it plans the joins that follow. The folders stay until the
cluster cleans its checkpoint folder: DataFrames returned to the caller still
read from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenantkit.session import require_checkpoint_dir


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder name on shared storage."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to shared storage and read back."""
    folder = work_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
