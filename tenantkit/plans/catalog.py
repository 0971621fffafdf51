"""Catalog jobs over a folder of snapshot tables.

Each function takes a SparkSession and the folder holding the snapshot tables
(``<root>/<table>.parquet``) and returns the job's DataFrame, lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantkit.operators import catalog as ops
from tenantkit.operators import hierarchy
from tenantkit.sources import tables


def select_catalog(spark: SparkSession, root: str, workspace_ids=None, types=None, item_ids=None) -> DataFrame:
    """Catalog items narrowed by optional workspace, type and id lists."""
    return ops.select_catalog(tables.artifacts(spark, root), workspace_ids, types, item_ids)


def exclude_staging(spark: SparkSession, root: str) -> DataFrame:
    """Non-staging lakehouses and warehouses of every workspace."""
    return ops.exclude_staging(tables.artifacts(spark, root))


def item_config(spark: SparkSession, root: str) -> DataFrame:
    """Configuration entry of every item except SQL endpoints."""
    return ops.item_config(tables.artifacts(spark, root))


def storage_config(spark: SparkSession, root: str) -> DataFrame:
    """Configuration of every non-staging lakehouse and warehouse with endpoint details."""
    return ops.storage_config(tables.artifacts(spark, root))


def exclude_default_models(spark: SparkSession, root: str) -> DataFrame:
    """Semantic models minus staging and default (mirroring) models."""
    return ops.exclude_default_models(tables.artifacts(spark, root))


def config_map(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace and type, name to configuration; the last listed item wins."""
    return ops.config_map(tables.artifacts(spark, root))


def normalize_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every role assignment as flat columns by principal type."""
    return ops.normalize_roles(tables.role_assignments(spark, root))


def validate_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every role assignment with the reasons it is not allowed for its scope."""
    return ops.validate_roles(tables.role_assignments(spark, root))


def quarantine_roles(spark: SparkSession, root: str, output: str) -> None:
    """Write valid and invalid role assignments to separate tables under ``output``."""
    checked = ops.validate_roles(tables.role_assignments(spark, root))
    checked.where("valid").write.mode("overwrite").parquet(f"{output}/valid_roles")
    checked.where("not valid").write.mode("overwrite").parquet(f"{output}/quarantined_roles")


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether every workspace is connected to and in sync with its branch."""
    return ops.sync_status(tables.workspaces(spark, root))


def workspace_config(spark: SparkSession, root: str) -> DataFrame:
    """Configuration record of every workspace with its normalised roles."""
    return ops.workspace_config(tables.workspaces(spark, root), tables.role_assignments(spark, root))


def classify_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Every workspace and item id or name, marked as id or name."""
    return ops.classify_identifiers(tables.workspaces(spark, root), tables.artifacts(spark, root))


def resolve_names(spark: SparkSession, root: str, references: DataFrame) -> DataFrame:
    """Resolve a table of references (ref_no, kind, workspace_id, reference) to ids and names."""
    return ops.resolve_names(tables.workspaces(spark, root), tables.artifacts(spark, root), references)


def folder_paths(spark: SparkSession, root: str) -> DataFrame:
    """Full path of every folder of the tenant."""
    return hierarchy.folder_paths(tables.folders(spark, root))


def export_paths(spark: SparkSession, root: str) -> DataFrame:
    """Export location of every exportable item of the tenant."""
    paths = hierarchy.folder_paths(tables.folders(spark, root))
    return hierarchy.export_paths(tables.artifacts(spark, root), paths)
