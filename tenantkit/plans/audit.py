"""Administrators' reports over the snapshot tables of the tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantkit.operators import audit, impact, operations
from tenantkit.sources import listings, tables


def failed_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Every semantic model with its latest refresh, and the exception if that failed."""
    runs = tables.read_table(spark, root, "run_history")
    return audit.failed_refresh_report(runs, tables.artifacts(spark, root), tables.workspaces(spark, root))


def orphaned_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose workspace or folder no longer exists, for an administrator's cleanup."""
    deleted = tables.read_table(spark, root, "deleted_workspaces")
    return audit.orphaned_items(tables.artifacts(spark, root), tables.folders(spark, root), tables.workspaces(spark, root), deleted)


def stale_shortcuts(spark: SparkSession, root: str) -> DataFrame:
    """One-lake shortcuts that point at items missing from the catalog."""
    return audit.stale_shortcuts(tables.shortcuts(spark, root), tables.artifacts(spark, root))


def shortcut_access_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Who can open a workspace's lakehouses but not the data behind their shortcuts."""
    return audit.shortcut_access_gaps(tables.shortcuts(spark, root), tables.artifacts(spark, root), tables.role_assignments(spark, root))


def quarantined_roles(spark: SparkSession, root: str) -> DataFrame:
    """Invalid role assignments with their reasons, for an access review."""
    return audit.quarantined_roles(tables.role_assignments(spark, root))


def capacity_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of every capacity and day, to plan schedules and capacity sizes."""
    return operations.capacity_peaks(tables.read_table(spark, root, "run_history"), tables.workspaces(spark, root))


def hardcoded_references(spark: SparkSession, root: str) -> DataFrame:
    """Workspace and item ids that templating leaves in repository files, and whether they leave the environment."""
    return audit.hardcoded_references(tables.repo_files(spark, root), tables.workspaces(spark, root), tables.artifacts(spark, root))


def connection_usage(spark: SparkSession, root: str) -> DataFrame:
    """What depends on each connection: the reach of a credential change, and connections to clean up."""
    records = listings.ingest_catalog_listings(tables.listing_pages(spark, root, "connections"))
    definitions = tables.read_table(spark, root, "item_definitions")
    return audit.connection_usage(records, definitions, tables.artifacts(spark, root), tables.shortcuts(spark, root))


def failure_impact(spark: SparkSession, root: str) -> DataFrame:
    """Items that may hold stale data because they or an item upstream failed in their latest run."""
    runs, definitions = (tables.read_table(spark, root, name) for name in ("run_history", "item_definitions"))
    return impact.failure_impact(
        runs, tables.artifacts(spark, root), definitions, tables.shortcuts(spark, root), tables.workspaces(spark, root)
    )


def run_quarantined_roles(spark: SparkSession, root: str, output: str) -> str:
    """Write the invalid role assignments as a table for the access review."""
    quarantined_roles(spark, root).write.mode("overwrite").parquet(output)
    return output
