"""Tenant exports: definition trees, templated trees, configuration documents, lakehouse metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.operators import catalog, definitions, hierarchy, parameters, shortcuts

ROLE_VARIANT_KEYS = {
    "Group": ["group_type", "email"],
    "User": ["user_principal_name"],
    "ServicePrincipal": ["app_id"],
}
ROLE_COMMON_KEYS = ["user_uuid", "user_type", "role", "display_name"]


def export_items(artifacts: DataFrame, folders: DataFrame) -> DataFrame:
    """Every exportable item with ``item_path = <workspaceId>/<export path>``."""
    paths = hierarchy.export_paths(artifacts, hierarchy.folder_paths(folders))
    return paths.select(
        F.col("id").alias("item_id"),
        "workspaceId",
        "type",
        F.concat(F.col("workspaceId"), F.lit("/"), F.col("path")).alias("item_path"),
    )


def export_definitions(artifacts: DataFrame, folders: DataFrame, item_definitions: DataFrame) -> DataFrame:
    """One row per stored definition part of every exportable item, decoded and placed."""
    items = export_items(artifacts, folders).drop("type")
    return definitions.unpack_definitions(items, item_definitions)


def export_templated_definitions(artifacts: DataFrame, folders: DataFrame, item_definitions: DataFrame) -> DataFrame:
    """Exported parts with environment-specific values already replaced by placeholders.

    Each file's parameters come from its own text, so the mask is part of the
    export's projection.
    """
    exported = export_definitions(artifacts, folders, item_definitions)
    keys = ["item_id", "workspaceId", "item_path", "path", "status"]
    masked = parameters.mask_repository_parameters(exported, keys)
    return masked.select(*keys[:-1], "content", "status", F.coalesce("changed", F.lit(False)).alias("changed"))


def export_inventory(artifacts: DataFrame, folders: DataFrame, item_definitions: DataFrame) -> DataFrame:
    """Parameter inventory of the unmasked exported files (``branch`` holds the item id)."""
    written = export_definitions(artifacts, folders, item_definitions).where(F.col("status") == "written").select(
        F.col("item_id").alias("branch"), "item_path", "path", "content"
    )
    return parameters.parameter_inventory(written)


def _role_object(r) -> F.Column:
    """A normalised role as a map holding only the keys of its principal type."""
    keys = list(ROLE_COMMON_KEYS)
    entries = []
    for k in catalog.ROLE_FIELDS:
        entries += [F.lit(k), r[k]]
    full = F.create_map(*entries)
    allowed = F.array(*[F.lit(k) for k in ROLE_COMMON_KEYS])
    for ptype, extra in ROLE_VARIANT_KEYS.items():
        allowed = F.when(
            r["user_type"] == ptype, F.array(*[F.lit(k) for k in keys + extra])
        ).otherwise(allowed)
    return F.map_filter(full, lambda k, v: F.array_contains(allowed, k))


def tenant_config_documents(workspaces: DataFrame, role_assignments: DataFrame, artifacts: DataFrame) -> DataFrame:
    """One JSON configuration document per workspace: details, roles and per-type item maps."""
    cfg = catalog.workspace_config(workspaces, role_assignments)
    per_type = (
        catalog.config_map(artifacts)
        .groupBy("workspaceId", "type")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("displayName", F.struct("id", "description", "folder_id")))
            ).alias("m")
        )
    )
    items = per_type.groupBy(F.col("workspaceId").alias("workspace_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("type", "m"))).alias("items")
    )
    joined = cfg.join(items, "workspace_id", "left")
    empty_items = F.create_map().cast(items.schema["items"].dataType)
    doc = F.struct(
        "workspace_id",
        "workspace_name",
        "workspace_description",
        "capacity_id",
        "capacity_region",
        F.transform("roles", _role_object).alias("workspace_roles"),
        F.coalesce(F.col("items"), empty_items).alias("items"),
    )
    return joined.select("workspace_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def lakehouse_metadata(artifacts: DataFrame, folders: DataFrame, shortcut_rows: DataFrame, schema_url: str) -> DataFrame:
    """Manifest, metadata file and shortcut list of every non-staging lakehouse."""
    lakes = catalog.exclude_staging(artifacts).where(F.col("type") == "Lakehouse").select(
        F.col("id").alias("lakehouse_id")
    )
    lakehouses = artifacts.where(F.col("type") == "Lakehouse")
    paths = hierarchy.export_paths(lakehouses, hierarchy.folder_paths(folders)).select(
        F.col("id").alias("lakehouse_id"), "workspaceId", F.col("path").alias("item_path")
    )
    base = lakes.join(paths, "lakehouse_id")
    manifests = definitions.render_manifests(lakehouses, schema_url).select(
        F.col("id").alias("lakehouse_id"), F.col("document").alias("manifest")
    )
    entries = (
        shortcuts.shortcut_metadata_entries(shortcut_rows, artifacts)
        .groupBy(F.col("lakehouseId").alias("lakehouse_id"))
        .agg(F.sort_array(F.collect_list(F.struct("ord", "entry"))).alias("e"))
        .select(
            "lakehouse_id",
            F.concat(F.lit("["), F.array_join(F.transform("e", lambda x: x["entry"]), ","), F.lit("]")).alias("list"),
        )
    )
    j = base.join(manifests, "lakehouse_id", "left").join(entries, "lakehouse_id", "left")
    files = F.array(
        F.struct(F.lit(".platform").alias("path"), F.col("manifest").alias("content")),
        F.struct(F.lit("metadata.json").alias("path"), F.lit("{}").alias("content")),
        F.struct(F.lit("shortcuts.metadata.json").alias("path"), F.coalesce(F.col("list"), F.lit("[]")).alias("content")),
    )
    return j.select("lakehouse_id", "workspaceId", "item_path", F.inline(files))
