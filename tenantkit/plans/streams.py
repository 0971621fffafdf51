"""Streaming jobs over the tenant's event, change and listing tables.

Each job reads its table as a file stream (a folder of files, or one file),
keeps its checkpoint and outputs under a work folder on shared storage, and
returns the resulting table. Rerunning with the same work folder resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantkit.streaming.changes import run_catalog_changes_stream
from tenantkit.streaming.listings import run_listings_stream
from tenantkit.streaming.outcomes import run_operation_outcomes_stream


def operation_outcomes_stream(spark: SparkSession, root: str, work_dir: str, gap_seconds: float = 1800) -> DataFrame:
    """Outcome of every activity session of every operation, from the status events as a stream."""
    return run_operation_outcomes_stream(spark, root, work_dir, gap_seconds=gap_seconds)


def catalog_changes_stream(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """The catalog snapshot after the change log read as a stream."""
    return run_catalog_changes_stream(spark, root, work_dir)


def ingest_catalog_listings_stream(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """Listing records from the listing pages read as a stream."""
    return run_listings_stream(spark, root, work_dir)
