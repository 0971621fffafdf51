"""Jobs over run logs and model metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantkit.operators import metadata, operations
from tenantkit.sources import tables


def operation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every long-running operation from its status log."""
    return operations.operation_outcomes(tables.status_events(spark, root))


def session_outcomes(spark: SparkSession, root: str, gap_seconds: float = 1800) -> DataFrame:
    """Outcome of every activity session of every operation (batch form of the stream)."""
    return operations.session_outcomes(tables.status_events(spark, root), gap_seconds)


def latest_refreshes(spark: SparkSession, root: str, top: int | None = None) -> DataFrame:
    """Runs of every item, newest first, optionally the latest ``top`` only."""
    return operations.latest_refreshes(tables.run_history(spark, root), top)


def enrich_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Every model partition with its table name in metadata order."""
    return metadata.enrich_partitions(tables.model_metadata(spark, root))


def scan_table_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Tables of every model with their partitions' modification and refresh times."""
    return metadata.scan_table_metadata(tables.model_metadata(spark, root))


def refresh_partitions(spark: SparkSession, root: str, model_ids, refresh_time, objects=()) -> DataFrame:
    """Partitions of the listed models with the selected ones stamped with the refresh time."""
    return metadata.refresh_partitions(tables.model_metadata(spark, root), model_ids, refresh_time, objects)


def run_refresh_partitions(spark: SparkSession, root: str, output: str, model_ids, refresh_time, objects=()) -> DataFrame:
    """Refresh and rewrite only the selected partitions of the stored partition table at ``output``."""
    refreshed = refresh_partitions(spark, root, model_ids, refresh_time, objects)
    metadata.write_refreshed_partitions(refreshed, output)
    return refreshed


def run_model_query(spark: SparkSession, root: str, query: str, as_json: bool = False, include_nulls: bool = True):
    """Run a Spark SQL query over the model tables, partitions and run history of the tenant.

    Views: ``model_tables``, ``model_partitions`` and ``run_history``.
    """
    mm = tables.model_metadata(spark, root)
    views = {
        "model_tables": metadata.model_tables(mm),
        "model_partitions": metadata.model_partitions(mm),
        "run_history": tables.run_history(spark, root),
    }
    return metadata.run_model_query(spark, views, query, as_json=as_json, include_nulls=include_nulls)
