"""Reports for tenant administrators: failures, leftovers, invalid roles, and what depends on fixed ids and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.text import utf8_or_null
from tenantkit.operators import deploy, lineage, parameters, pipelines, shortcuts
from tenantkit.operators.catalog import role_faults

OWN_WORKSPACE = "00000000-0000-0000-0000-000000000000"  # in a shortcut's target: the shortcut's own workspace
HEX_ID = r"(?<![0-9A-Fa-f-])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Fa-f-])"


def failed_refresh_report(run_history: DataFrame, artifacts: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Every semantic model with its latest refresh, and the exception if that refresh failed.

    The latest refresh has the greatest start time, finished or not; one
    without a start time comes last, and of equal times the smallest id counts.
    Only the ids of runs are compared; the exception texts of the chosen runs
    are joined afterwards, so long texts of old failures are never shuffled.
    """
    models = artifacts.where("type = 'SemanticModel'").select("id", "displayName", "workspaceId").dropDuplicates(["id"])
    refreshes = run_history.where("kind = 'SemanticModelRefresh'")
    # The least struct: -time puts the greatest time first, and a missing time is marked as last.
    order = F.struct(F.col("startTime").isNull().alias("late"), (-F.unix_micros("startTime")).alias("t"), F.col("id").alias("id"))
    latest = refreshes.groupBy("itemId").agg(
        F.min(F.struct(order.alias("order"), "startTime", "endTime", "status")).alias("run")
    )
    errors = refreshes.where("status = 'Failed'").join(latest.select(F.col("run.order.id").alias("id")), "id", "left_semi")
    errors = errors.groupBy(F.col("id").alias("refresh_id")).agg(F.first("serviceExceptionJson").alias("exception"))
    names = workspaces.select(F.col("id").alias("workspaceId"), F.col("displayName").alias("workspace_name"))
    report = models.join(latest.withColumnRenamed("itemId", "id"), "id", "left").join(names, "workspaceId", "left")
    return (
        report.withColumn("refresh_id", F.col("run.order.id"))
        .join(errors, "refresh_id", "left")
        .select(
            F.col("id").alias("model_id"),
            "displayName",
            "workspaceId",
            "workspace_name",
            "refresh_id",
            "run.startTime",
            "run.endTime",
            "run.status",
            F.coalesce(F.col("run.status") == "Failed", F.lit(False)).alias("failed"),
            "exception",
        )
    )


def orphaned_items(artifacts: DataFrame, folders: DataFrame, workspaces: DataFrame, deleted_workspaces: DataFrame) -> DataFrame:
    """Items whose workspace no longer exists, or whose folder is missing from their workspace, with the reason."""
    existing = workspaces.select(F.col("id").alias("workspaceId")).join(
        deleted_workspaces.select(F.col("id").alias("workspaceId")), "workspaceId", "left_anti"
    )
    known = folders.select("workspaceId", F.col("id").alias("folderId")).distinct()
    items = artifacts.select("id", "displayName", "type", "workspaceId", "folderId").dropDuplicates(["id"])
    checked = items.join(existing.withColumn("has_workspace", F.lit(True)), "workspaceId", "left").join(
        known.withColumn("has_folder", F.lit(True)), ["workspaceId", "folderId"], "left"
    )
    in_folder = F.coalesce(F.col("folderId"), F.lit("")) != ""
    reason = F.when(F.col("has_workspace").isNull(), F.lit("no_workspace")).when(
        in_folder & F.col("has_folder").isNull(), F.lit("no_folder")
    )
    return checked.select("id", "displayName", "type", "workspaceId", "folderId", reason.alias("reason")).where("reason is not null")


def stale_shortcuts(shortcut_rows: DataFrame, artifacts: DataFrame) -> DataFrame:
    """One-lake shortcuts whose target item is missing from the target workspace, counted for each lakehouse."""
    target = F.col("target.oneLake")
    found = shortcut_rows.where("target.type = 'OneLake'").select(
        "ord",
        "workspaceId",
        "lakehouseId",
        "path",
        "name",
        target["workspaceId"].alias("target_workspace_id"),
        target["itemId"].alias("target_item_id"),
    ).dropDuplicates(["ord"])
    place = F.when(F.col("target_workspace_id") == OWN_WORKSPACE, F.col("workspaceId")).otherwise(F.col("target_workspace_id"))
    items = artifacts.select(F.col("id").alias("target_item_id"), F.col("workspaceId").alias("place"))
    stale = found.withColumn("place", place).join(items, ["target_item_id", "place"], "left_anti")
    # Counted by an aggregate and a join: a lakehouse with most of the shortcuts isn't gathered in one task.
    counts = stale.groupBy("lakehouseId").agg(F.count(F.lit(1)).alias("stale_in_lakehouse"))
    names = artifacts.select(F.col("id").alias("lakehouseId"), F.col("displayName").alias("lakehouse_name")).dropDuplicates(["lakehouseId"])
    return stale.join(counts.join(names, "lakehouseId", "left"), "lakehouseId").select(
        "ord", "workspaceId", "lakehouseId", "lakehouse_name", "path", "name", "target_workspace_id", "target_item_id", "stale_in_lakehouse"
    )


def shortcut_access_gaps(shortcut_rows: DataFrame, artifacts: DataFrame, role_assignments: DataFrame) -> DataFrame:
    """Principals with a role in a workspace but none in another one that its one-lake shortcuts lead to.

    Shortcuts to missing items don't count, nor do invalid role assignments. A
    group is a principal like any other, since its members aren't known.
    Shortcuts are summed up for each pair of workspaces before principals come in.
    """
    target = F.struct(F.col("target.oneLake.itemId").alias("id"), F.col("target.oneLake.workspaceId").alias("workspaceId"))
    leading_out = (F.col("to.workspaceId") != OWN_WORKSPACE) & (F.col("to.workspaceId") != F.col("workspaceId"))
    links = shortcut_rows.where("target.type = 'OneLake'").select("workspaceId", "lakehouseId", "path", "name", target.alias("to")).where(leading_out)
    links = links.select("workspaceId", "lakehouseId", "path", "name", F.col("to.id").alias("item_id"), F.col("to.workspaceId").alias("target_workspace_id"))
    items = artifacts.select(F.col("id").alias("item_id"), F.col("workspaceId").alias("target_workspace_id"))
    ways = (
        links.join(items, ["item_id", "target_workspace_id"], "left_semi")
        .groupBy("workspaceId", "target_workspace_id", "lakehouseId", "path", "name")
        .agg(F.lit(1).alias("one"))
        .groupBy("workspaceId", "target_workspace_id", "lakehouseId")
        .agg(F.count("one").alias("shortcuts"))
        .groupBy("workspaceId", "target_workspace_id")
        .agg(F.sum("shortcuts").alias("shortcuts"), F.count("lakehouseId").alias("lakehouses"))
    )
    valid = role_assignments.where((F.col("scope") == "Workspace") & (F.size(role_faults()) == 0))
    access = valid.select(F.col("id").alias("principal_id"), F.col("scopeId").alias("workspaceId")).distinct()
    there = access.withColumnRenamed("workspaceId", "target_workspace_id")
    return (
        access.where("principal_id is not null")
        .join(ways, "workspaceId")
        .join(there, ["principal_id", "target_workspace_id"], "left_anti")
        .select("principal_id", "workspaceId", "target_workspace_id", "shortcuts", "lakehouses")
    )


def quarantined_roles(role_assignments: DataFrame) -> DataFrame:
    """The role assignments that validation rejects, as stored, with the reasons."""
    faults = role_assignments.withColumn("reasons", role_faults()).where(F.size("reasons") > 0)
    return faults.select(
        "ord",
        "scope",
        "scopeId",
        F.col("id").alias("principal_id"),
        F.col("principal.type").alias("principal_type"),
        F.col("principal.displayName").alias("display_name"),
        "role",
        "reasons",
    ).dropDuplicates(["ord"])


def hardcoded_references(repo_files: DataFrame, workspaces: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Ids of workspaces and items that stay in repository files after templating, counted for each file.

    ``outside`` is true for a reference that leaves the workspace which the
    file's branch deploys to, and null if the branch has no such workspace.
    """
    masked = parameters.mask_repository_parameters(repo_files)
    ids = F.regexp_extract_all(utf8_or_null(F.col("content")), F.lit(HEX_ID), F.lit(0))
    found = masked.select(*parameters.FILE_KEYS, F.explode(ids).alias("id")).withColumn("id", F.lower("id"))
    counts = found.groupBy(*parameters.FILE_KEYS, "id").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))

    known = workspaces.select(F.col("id").alias("target_id"), F.lit("workspace").alias("target_kind"), F.col("id").alias("target_workspace_id"))
    items = artifacts.select(F.col("id").alias("target_id"), F.lit("item").alias("target_kind"), F.col("workspaceId").alias("target_workspace_id"))
    known = known.union(items.dropDuplicates(["target_id"])).withColumn("id", F.lower("target_id"))
    own = deploy.first_workspace_by_name(workspaces).withColumnRenamed("target_workspace_id", "own_workspace")
    name = F.concat(deploy.project_of(F.col("item_path")), deploy.branch_suffix(F.col("branch")))
    return (
        counts.join(known, "id")
        .withColumn("workspace_name", name)
        .join(own, "workspace_name", "left")
        .select(
            *parameters.FILE_KEYS,
            "target_id",
            "target_kind",
            "target_workspace_id",
            "occurrences",
            (F.col("target_workspace_id") != F.col("own_workspace")).alias("outside"),
        )
    )


def connection_usage(records: DataFrame, item_definitions: DataFrame, artifacts: DataFrame, shortcut_rows: DataFrame) -> DataFrame:
    """The pipelines and lakehouses that use each connection, and the listed connections that nothing uses.

    ``records`` are the ingested records of connection listings. ``places``
    counts a pipeline's copy activities or a lakehouse's shortcuts.
    """
    field = {name: F.get_json_object("record", f"$.{name}") for name in ("id", "displayName", "gatewayId")}
    details = F.struct(field["displayName"].alias("displayName"), field["gatewayId"].alias("gateway_id"))
    listed = (
        records.select(field["id"].alias("connection_id"), details.alias("details"), "listing_id", "ord")
        .where("connection_id is not null")
        .groupBy("connection_id")
        .agg(F.min_by("details", F.struct("listing_id", "ord")).alias("details"))
    )

    files = lineage.stored_files(item_definitions, artifacts, "DataPipeline", pipelines.PIPELINE_PATH)
    activities = pipelines.extract_activity_variables(files).select(
        F.col("source_connection").alias("connection_id"), F.col("branch").alias("item_id"), F.lit("activity").alias("use")
    )
    targets = shortcut_rows.select("ord", "lakehouseId", shortcuts.target_fields(shortcut_rows)["connectionId"].alias("connection_id"))
    links = targets.dropDuplicates(["ord"]).select("connection_id", F.col("lakehouseId").alias("item_id"), F.lit("shortcut").alias("use"))
    uses = activities.union(links).where("connection_id <> ''").groupBy("connection_id", "item_id", "use").count()
    return uses.join(listed.withColumn("listed", F.lit(True)), "connection_id", "full").select(
        "connection_id",
        "item_id",
        "use",
        F.coalesce("count", F.lit(0)).cast("int").alias("places"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "details.displayName",
        "details.gateway_id",
    )
