"""Lineage across repositories, stored definitions and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.functions.encoding import from_base64, is_base64
from tenantkit.functions.text import utf8_or_null
from tenantkit.operators import dataflows, pipelines, reports
from tenantkit.operators.definitions import first_parts
from tenantkit.sources.json_documents import parse_lenient


def destination_lineage(repo_files: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Every dataflow destination and copy-activity sink resolved to the catalog item it writes to."""
    flows = dataflows.extract_dataflow_variables(repo_files).select(
        F.lit("dataflow").alias("source"),
        "branch",
        "item_path",
        "position",
        F.col("workspaceId").alias("target_workspace_id"),
        F.when(F.col("destination_type") == "SemanticModel", F.col("semanticModelId"))
        .when(F.col("destination_type") == "Warehouse", F.col("warehouseId"))
        .when(F.col("destination_type") == "Lakehouse", F.col("lakehouseId"))
        .alias("target_id"),
    )
    acts = pipelines.extract_activity_variables(repo_files)
    w = Window.partitionBy("branch", "item_path").orderBy("activity_index", "subactivity_index")
    sinks = acts.select(
        F.lit("activity").alias("source"),
        "branch",
        "item_path",
        F.dense_rank().over(w).cast("int").alias("position"),
        F.col("sink_workspace_id").alias("target_workspace_id"),
        F.col("sink_artifact_id").alias("target_id"),
    )
    rows = flows.unionByName(sinks)
    items = artifacts.select(
        F.col("id").alias("target_id"), F.col("workspaceId").alias("target_workspace_id"), F.col("type").alias("target_type")
    ).dropDuplicates(["target_id"])
    joined = rows.join(items, ["target_id", "target_workspace_id"], "left")
    return joined.select(
        "source",
        "branch",
        "item_path",
        "position",
        "target_workspace_id",
        "target_id",
        "target_type",
        F.col("target_type").isNotNull().alias("found"),
    )


def stored_parts(item_definitions: DataFrame) -> DataFrame:
    """Decoded parts of stored definitions: (item_id, path, content, ok); the first of a repeated path wins."""
    parts = item_definitions.select(F.col("id").alias("item_id"), F.explode(first_parts(F.col("parts"))).alias("part"))
    payload = F.col("part.payload")
    ok = F.coalesce(is_base64(payload), F.lit(False))
    return parts.where(F.col("part.path").isNotNull()).select(
        "item_id", "part.path", F.when(ok, from_base64(payload)).alias("content"), ok.alias("ok")
    )


def stored_files(item_definitions: DataFrame, artifacts: DataFrame, item_type: str, path: str) -> DataFrame:
    """The stored definition file at ``path`` of every item of a type, shaped like a repository file.

    Its ``branch`` holds the item's id, so that results can be traced to the item.
    """
    ids = artifacts.where(F.col("type") == item_type).select(F.col("id").alias("item_id"))
    stored = item_definitions.select("id", F.filter("parts", lambda p: p["path"] == path).alias("parts"))
    files = stored_parts(stored.where("size(parts) > 0").dropDuplicates(["id"])).join(ids, "item_id", "left_semi")
    return files.select(F.col("item_id").alias("branch"), F.lit(f"stored.{item_type}").alias("item_path"), "path", "content")


def report_bindings(repo_files: DataFrame, item_definitions: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Report bindings from repository files (key ``<branch>/<item_path>``) and stored report definitions."""
    repo = reports.report_files(repo_files)
    b, ws, name, mid = reports.parse_binding(F.col("doc"))
    from_repo = repo.select(
        F.lit("repo").alias("source"),
        F.concat(F.col("branch"), F.lit("/"), F.col("item_path")).alias("report_key"),
        b.alias("binding"),
        ws.alias("workspace_name"),
        name.alias("model_name"),
        mid.alias("model_id"),
    )
    return from_repo.unionByName(stored_report_bindings(item_definitions, artifacts))


def stored_report_bindings(item_definitions: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Report bindings from stored report definitions, the key being the report's id."""
    report_ids = artifacts.where(F.col("type") == "Report").select(F.col("id").alias("item_id")).distinct()
    bound = item_definitions.select("id", F.filter("parts", lambda p: p["path"] == reports.PBIR_PATH).alias("parts")).where("size(parts) > 0")
    parts = stored_parts(bound.dropDuplicates(["id"])).join(report_ids, "item_id")
    svc = parts.select("item_id", parse_lenient(utf8_or_null(F.col("content"))).alias("doc"))
    b, ws, name, mid = reports.parse_binding(F.col("doc"))
    return svc.select(
        F.lit("service").alias("source"),
        F.col("item_id").alias("report_key"),
        b.alias("binding"),
        ws.alias("workspace_name"),
        name.alias("model_name"),
        mid.alias("model_id"),
    )
