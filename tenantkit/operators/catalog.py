"""Catalog queries: selection, staging filters, item configuration, roles, name resolution.

All operators take distinct snapshot tables (see :mod:`tenantkit.sources.tables`)
and return DataFrames. None of them collects rows to the driver; joins are
equi-joins keyed by workspace so that work spreads with the tenant.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.identifiers import is_identifier

ITEM_COLUMNS = ["id", "displayName", "type", "description", "folderId", "workspaceId", "ord"]

# Principal types the platform accepts in any role assignment.
PRINCIPAL_TYPES = ["User", "Group", "ServicePrincipal", "ServicePrincipalProfile"]

# Roles accepted per assignment scope.
SCOPE_ROLES = {
    "Workspace": ["Admin", "Contributor", "Member", "Viewer"],
    "DeploymentPipeline": ["Admin", "Contributor", "Member", "Viewer"],
    "Connection": ["Owner", "User", "UserWithReshare"],
    "Domain": ["Admin", "Contributor"],
}

STORAGE_TYPES = ["Lakehouse", "Warehouse"]


def _filter_in(df: DataFrame, column: str, values: Iterable[str] | DataFrame | None) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias("__key")).distinct()
        return df.join(keys, df[column] == keys["__key"], "left_semi")
    return df.where(F.col(column).isin(list(values)))


def select_catalog(
    artifacts: DataFrame,
    workspace_ids: Iterable[str] | DataFrame | None = None,
    types: Iterable[str] | DataFrame | None = None,
    item_ids: Iterable[str] | DataFrame | None = None,
) -> DataFrame:
    """Items narrowed by workspace ids, types and item ids; an absent list does not filter.

    Lists may be Python lists (small, pushed to the scan as ``IN``) or one-column
    DataFrames of any size (applied as semi-joins).
    """
    df = artifacts.select(*ITEM_COLUMNS)
    df = _filter_in(df, "workspaceId", workspace_ids)
    df = _filter_in(df, "type", types)
    df = _filter_in(df, "id", item_ids)
    return df.dropDuplicates(["id"])


def not_staging(name: Column) -> Column:
    """Names that do not mark an item as staging; a null name is kept."""
    return F.coalesce(~F.lower(name).contains("staging"), F.lit(True))


def exclude_staging(artifacts: DataFrame) -> DataFrame:
    """Lakehouses and warehouses whose name does not contain 'staging' in any case."""
    return (
        artifacts.where(F.col("type").isin(STORAGE_TYPES) & not_staging(F.col("displayName")))
        .select("id", "workspaceId", "type", "displayName")
        .dropDuplicates(["id"])
    )


def item_config(artifacts: DataFrame) -> DataFrame:
    """Each item's configuration entry; folder_id is '' for items at the root."""
    return (
        artifacts.where(F.col("type") != "SQLEndpoint")
        .select(
            "id",
            "workspaceId",
            "type",
            "displayName",
            "description",
            F.coalesce(F.col("folderId"), F.lit("")).alias("folder_id"),
        )
        .dropDuplicates(["id"])
    )


def storage_config(artifacts: DataFrame) -> DataFrame:
    """Non-staging lakehouses and warehouses with their SQL endpoint or connection string."""
    is_lake = F.col("type") == "Lakehouse"
    is_wh = F.col("type") == "Warehouse"
    return artifacts.where(F.col("type").isin(STORAGE_TYPES) & not_staging(F.col("displayName"))).select(
        "id",
        "workspaceId",
        "type",
        "displayName",
        "description",
        F.coalesce(F.col("folderId"), F.lit("")).alias("folder_id"),
        F.when(is_lake, F.col("properties.sqlEndpointProperties.id")).alias("sql_endpoint_id"),
        F.when(is_lake, F.col("properties.sqlEndpointProperties.connectionString")).alias(
            "sql_endpoint_connection_string"
        ),
        F.when(is_wh, F.col("properties.connectionString")).alias("connection_string"),
    ).dropDuplicates(["id"])


def exclude_default_models(artifacts: DataFrame) -> DataFrame:
    """Semantic models minus staging models and default models of a lakehouse or warehouse.

    A model is dropped when its lower-cased name contains 'staging' or, as a
    literal substring, the lower-cased name of a non-staging lakehouse or
    warehouse of its workspace. The containment test is an equi-join, not a
    nested loop: each model name is cut into its substrings of exactly the
    lengths that storage names of its workspace have, and those substrings
    are matched to the names by equality on (workspace, text).
    """
    models = artifacts.where(F.col("type") == "SemanticModel").select("id", "workspaceId", "displayName").dropDuplicates(["id"])
    names = (
        exclude_staging(artifacts)
        .where(F.col("displayName").isNotNull())
        .select("workspaceId", F.lower("displayName").alias("name"))
        .distinct()
    )
    lengths = names.select("workspaceId", F.length("name").alias("len")).distinct()
    candidates = (
        models.where(F.col("displayName").isNotNull())
        .select("id", "workspaceId", F.lower("displayName").alias("lname"))
        .join(lengths, "workspaceId")
        .where(F.col("len") <= F.length("lname"))
        .select(
            "id",
            "workspaceId",
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.length("lname") - F.col("len") + 1),
                    lambda pos: F.substring(F.col("lname"), pos, F.col("len")),
                )
            ).alias("name"),
        )
    )
    mirrored = candidates.join(names, ["workspaceId", "name"], "left_semi").select("id").distinct()
    kept = models.where(not_staging(F.col("displayName")))
    return kept.join(mirrored, "id", "left_anti")


def config_map(artifacts: DataFrame) -> DataFrame:
    """Per (workspace, type, name) the configuration of the last listed item.

    A partial ``max_by`` per key, so a hot workspace is combined map-side.
    """
    return (
        item_config_with_ord(artifacts)
        .groupBy("workspaceId", "type", "displayName")
        .agg(F.max_by(F.struct("id", "description", "folder_id"), F.col("ord")).alias("w"))
        .select("workspaceId", "type", "displayName", "w.id", "w.description", "w.folder_id")
    )


def item_config_with_ord(artifacts: DataFrame) -> DataFrame:
    return artifacts.where(F.col("type") != "SQLEndpoint").select(
        "id",
        "workspaceId",
        "type",
        "displayName",
        "description",
        F.coalesce(F.col("folderId"), F.lit("")).alias("folder_id"),
        "ord",
    )


ROLE_FIELDS = [
    "user_uuid",
    "user_type",
    "role",
    "display_name",
    "group_type",
    "email",
    "user_principal_name",
    "app_id",
]


def normalize_roles(role_assignments: DataFrame) -> DataFrame:
    """Flat role columns; the variant columns that apply depend on the principal type."""
    ptype = F.col("principal.type")
    is_group = F.coalesce(ptype == "Group", F.lit(False))
    is_user = F.coalesce(ptype == "User", F.lit(False))
    is_sp = F.coalesce(ptype == "ServicePrincipal", F.lit(False))
    return role_assignments.select(
        "ord",
        "scope",
        "scopeId",
        F.col("id").alias("user_uuid"),
        ptype.alias("user_type"),
        "role",
        F.coalesce(F.col("principal.displayName"), F.lit("")).alias("display_name"),
        F.when(is_group, F.coalesce(F.col("principal.groupDetails.groupType"), F.lit(""))).alias("group_type"),
        F.when(is_group, F.coalesce(F.col("principal.groupDetails.email"), F.lit(""))).alias("email"),
        F.when(is_user, F.coalesce(F.col("principal.userDetails.userPrincipalName"), F.lit(""))).alias(
            "user_principal_name"
        ),
        F.when(is_sp, F.coalesce(F.col("principal.servicePrincipalDetails.aadAppId"), F.lit(""))).alias("app_id"),
    )


def _role_allowed(scope: Column, role: Column) -> Column:
    allowed = F.lit(False)
    for name, roles in SCOPE_ROLES.items():
        allowed = F.when(scope == name, role.isin(roles)).otherwise(allowed)
    return F.coalesce(allowed, F.lit(False))


def role_faults() -> Column:
    """The reasons why a role assignment is not allowed for its scope; empty when valid."""
    bad_type = ~F.coalesce(F.col("principal.type").isin(PRINCIPAL_TYPES), F.lit(False))
    bad_role = ~_role_allowed(F.col("scope"), F.col("role"))
    return F.array_compact(F.array(F.when(bad_type, F.lit("bad_type")), F.when(bad_role, F.lit("bad_role"))))


def validate_roles(role_assignments: DataFrame) -> DataFrame:
    """Each assignment with the reasons it is not allowed for its scope (empty when valid)."""
    reasons = role_faults()
    return role_assignments.select(
        "ord",
        "scope",
        "scopeId",
        F.col("principal.id").alias("principal_id"),
        (F.size(reasons) == 0).alias("valid"),
        reasons.alias("reasons"),
    )


def sync_status(workspaces: DataFrame) -> DataFrame:
    """Whether each workspace is connected to a branch and its head equals the remote commit."""
    remote = F.nullif(F.col("git.remoteCommitHash"), F.lit(""))
    head = F.nullif(F.col("git.workspaceHead"), F.lit(""))
    return workspaces.select(
        F.col("id").alias("workspace_id"),
        F.col("git").isNotNull().alias("connected"),
        F.coalesce(remote == head, F.lit(False)).alias("in_sync"),
    )


def workspace_config(workspaces: DataFrame, role_assignments: DataFrame) -> DataFrame:
    """One configuration record per workspace with its workspace-scope roles in listing order."""
    roles = (
        normalize_roles(role_assignments)
        .where(F.col("scope") == "Workspace")
        .groupBy(F.col("scopeId").alias("workspace_id"))
        .agg(F.sort_array(F.collect_list(F.struct("ord", *ROLE_FIELDS))).alias("r"))
        .select("workspace_id", F.transform("r", lambda x: x.dropFields("ord")).alias("roles"))
    )
    base = workspaces.dropDuplicates(["id"]).select(
        F.col("id").alias("workspace_id"),
        F.col("displayName").alias("workspace_name"),
        F.col("description").alias("workspace_description"),
        F.col("capacityId").alias("capacity_id"),
        F.coalesce(F.col("capacityRegion"), F.lit("")).alias("capacity_region"),
    )
    empty = F.array().cast(roles.schema["roles"].dataType)
    return base.join(roles, "workspace_id", "left").select(
        *base.columns, F.coalesce(F.col("roles"), empty).alias("roles")
    )


def classify_identifiers(workspaces: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Every distinct workspace and item id or name, marked as an id or a name."""
    values = (
        workspaces.select(F.col("id").alias("value"))
        .unionByName(workspaces.select(F.col("displayName").alias("value")))
        .unionByName(artifacts.select(F.col("id").alias("value")))
        .unionByName(artifacts.select(F.col("displayName").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", is_identifier(F.col("value")).alias("is_id"))


def resolve_names(workspaces: DataFrame, artifacts: DataFrame, references: DataFrame) -> DataFrame:
    """Resolve references to ids, and ids back to names.

    ``references`` has ``ref_no``, ``kind`` ('workspace' or 'item'),
    ``workspace_id`` (for items) and ``reference``. An id passes through
    unchecked and gets the name of the row with that id. A name matches
    exactly; for items ``<name>.<type>`` matches name and type when the type
    exists in the catalog. The first match in listing order wins.
    """
    refs = references.select(
        F.col("ref_no").cast("int").alias("ref_no"), "kind", "workspace_id", "reference"
    ).withColumn("is_id", F.coalesce(is_identifier(F.col("reference")), F.lit(False)))

    ws = workspaces.dropDuplicates(["id"])
    items = artifacts

    ws_by_id = ws.select(F.lit("workspace").alias("kind"), F.col("id").alias("reference"), F.col("displayName").alias("id_name"))
    item_by_id = items.select(
        F.lit("item").alias("kind"), F.col("id").alias("reference"), F.col("displayName").alias("id_name")
    ).dropDuplicates(["reference"])
    by_id = ws_by_id.unionByName(item_by_id)

    ws_by_name = ws.groupBy(F.col("displayName").alias("reference")).agg(
        F.min_by("id", "ord").alias("ws_id")
    )
    types = items.select(F.col("type").alias("ref_type")).distinct()
    item_by_name = items.groupBy(F.col("workspaceId").alias("workspace_id"), F.col("displayName").alias("ref_name")).agg(
        F.min_by("id", "ord").alias("name_id"), F.min_by("displayName", "ord").alias("name_name")
    )
    item_by_typed = items.groupBy(
        F.col("workspaceId").alias("workspace_id"),
        F.col("displayName").alias("ref_name"),
        F.col("type").alias("ref_type"),
    ).agg(F.min_by("id", "ord").alias("typed_id"), F.min_by("displayName", "ord").alias("typed_name"))

    dotted = F.col("reference").contains(".")
    split = refs.withColumn(
        "ref_type", F.when(dotted, F.substring_index("reference", ".", -1))
    ).withColumn(
        "ref_name",
        F.when(dotted, F.expr("substring(reference, 1, length(reference) - length(ref_type) - 1)")),
    )
    split = split.join(types.withColumn("type_known", F.lit(True)), "ref_type", "left")
    typed = F.coalesce(F.col("type_known"), F.lit(False))

    out = (
        split.join(by_id, ["kind", "reference"], "left")
        .join(ws_by_name, "reference", "left")
        .join(item_by_typed, ["workspace_id", "ref_name", "ref_type"], "left")
        .join(
            item_by_name.withColumnRenamed("ref_name", "reference"),
            ["workspace_id", "reference"],
            "left",
        )
    )
    is_ws = F.col("kind") == "workspace"
    resolved = (
        F.when(F.col("is_id"), F.col("reference"))
        .when(is_ws, F.col("ws_id"))
        .when(typed, F.col("typed_id"))
        .otherwise(F.col("name_id"))
    )
    name = (
        F.when(F.col("is_id"), F.col("id_name"))
        .when(is_ws, F.when(F.col("ws_id").isNotNull(), F.col("reference")))
        .when(typed, F.col("typed_name"))
        .otherwise(F.col("name_name"))
    )
    return out.select("ref_no", "kind", "reference", resolved.alias("resolved_id"), name.alias("name"))
