"""Export, lineage and shortcut jobs over the tenant snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.operators import definitions, deploy, exports, lineage, reports, shortcuts
from tenantkit.sources import tables
from tenantkit.functions.numbering import number_rows
from tenantkit.functions.text import utf8_or_null
from tenantkit.sources.file_tree import write_file_tree
from tenantkit.sources.json_documents import parse_document


def export_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Placed, decoded definition parts of every exportable item of the tenant."""
    return exports.export_definitions(
        tables.artifacts(spark, root), tables.folders(spark, root), tables.item_definitions(spark, root)
    )


def run_export_definitions(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Export every item's definition files under ``output`` and return the export report.

    Only 'written' parts are written; rejected paths, bad payloads and items
    without a definition are reported in the returned rows. Rerunning writes
    the same bytes to the same files.
    """
    rows = export_definitions(spark, root)
    write_file_tree(rows.where(F.col("status") == "written"), output)
    return rows


def export_templated_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Exported parts with environment-specific values replaced by placeholders."""
    return exports.export_templated_definitions(
        tables.artifacts(spark, root), tables.folders(spark, root), tables.item_definitions(spark, root)
    )


def run_export_templated_definitions(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write the templated tree under ``output/tree`` and the inventory beside it."""
    a, f, d = tables.artifacts(spark, root), tables.folders(spark, root), tables.item_definitions(spark, root)
    rows = exports.export_templated_definitions(a, f, d)
    write_file_tree(rows.where(F.col("status") == "written"), f"{output}/tree")
    exports.export_inventory(a, f, d).withColumnRenamed("branch", "item_id").write.mode("overwrite").parquet(
        f"{output}/parameter_inventory"
    )
    return rows


def export_tenant_config(spark: SparkSession, root: str) -> DataFrame:
    """One configuration document per workspace."""
    return exports.tenant_config_documents(
        tables.workspaces(spark, root), tables.role_assignments(spark, root), tables.artifacts(spark, root)
    )


def run_export_tenant_config(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write ``<output>/<workspace_id>/config.json`` for every workspace."""
    docs = export_tenant_config(spark, root)
    write_file_tree(
        docs.select(
            F.col("workspace_id").alias("item_path"),
            F.lit("config.json").alias("path"),
            F.encode("document", "UTF-8").alias("content"),
        ),
        output,
    )
    return docs


def render_manifests(spark: SparkSession, root: str, schema_url: str) -> DataFrame:
    """The ``.platform`` manifest of every exportable item."""
    return definitions.render_manifests(tables.artifacts(spark, root), schema_url)


def export_lakehouse_metadata(spark: SparkSession, root: str, schema_url: str) -> DataFrame:
    """Manifest, metadata file and shortcut list of every non-staging lakehouse."""
    return exports.lakehouse_metadata(
        tables.artifacts(spark, root), tables.folders(spark, root), tables.shortcuts(spark, root), schema_url
    ).select("lakehouse_id", "item_path", "path", "content")


def run_export_lakehouse_metadata(spark: SparkSession, root: str, output: str, schema_url: str) -> DataFrame:
    """Write the three files of every lakehouse under ``<output>/<workspaceId>/<item_path>``."""
    rows = exports.lakehouse_metadata(
        tables.artifacts(spark, root), tables.folders(spark, root), tables.shortcuts(spark, root), schema_url
    )
    write_file_tree(
        rows.select(
            F.concat("workspaceId", F.lit("/"), "item_path").alias("item_path"),
            "path",
            F.encode("content", "UTF-8").alias("content"),
        ),
        output,
    )
    return rows.select("lakehouse_id", "item_path", "path", "content")


def shortcut_targets(spark: SparkSession, root: str) -> DataFrame:
    """Every shortcut's target reduced to its named variant."""
    return shortcuts.shortcut_targets(tables.shortcuts(spark, root))


def enrich_shortcuts(spark: SparkSession, root: str) -> DataFrame:
    """One-lake shortcuts with their target item type."""
    return shortcuts.enrich_shortcuts(tables.shortcuts(spark, root), tables.artifacts(spark, root))


def existing_shortcuts(shortcut_rows: DataFrame) -> DataFrame:
    """Current shortcuts, the first row by ord per (lakehouse, path, name), with their target JSON."""
    fields = shortcuts.target_fields(shortcut_rows)
    rows = shortcut_rows.select(
        "ord", "lakehouseId", "path", "name", F.col("target.type").alias("target_type"),
        shortcuts.target_object(F.col("target.type"), fields).alias("target_json"),
    )
    first = rows.groupBy(*shortcuts.KEY).agg(F.min_by(F.struct("target_type", "target_json"), "ord").alias("t"))
    return first.select(*shortcuts.KEY, "t.target_type", "t.target_json")


def merge_shortcuts(spark: SparkSession, root: str, requests: DataFrame, policy: str = "Abort") -> DataFrame:
    """Merge ordered shortcut requests into the tenant's lakehouse shortcuts under a conflict policy."""
    return shortcuts.merge_shortcuts(existing_shortcuts(tables.shortcuts(spark, root)), requests, policy)


def shortcut_requests_from_repository(repo_files: DataFrame, plan: DataFrame) -> DataFrame:
    """Shortcut creation requests from repository lakehouse files whose items deploy as updates.

    Entries of each ``shortcuts.metadata.json`` become requests in order of
    branch, item path and position in the file; an all-zero one-lake
    workspace id stands for the target workspace.
    """
    files = repo_files.where(
        (F.col("path") == "shortcuts.metadata.json") & F.col("item_path").endswith(".Lakehouse")
    ).join(
        plan.where(F.col("action") == "update").select("branch", "item_path", "item_id", "target_workspace_id"),
        ["branch", "item_path"],
    )
    parsed = files.select(
        "branch", "item_path", "item_id", "target_workspace_id",
        F.try_variant_get(parse_document(utf8_or_null(F.col("content"))), "$", "array<variant>").alias("entries"),
    ).where(F.col("entries").isNotNull())
    entries = number_rows(
        parsed.select(
            "branch", "item_path", "item_id", "target_workspace_id", F.posexplode("entries").alias("pos", "e")
        ),
        ["branch", "item_path", "pos"],
        "request_no",
    )
    ttype = F.try_variant_get("e", "$.target.type", "string")
    vname = shortcuts.variant_name(ttype)
    fields = F.lit(None).cast("map<string,string>")
    for name in ["oneLake", "adlsGen2", "amazonS3", "s3Compatible", "googleCloudStorage", "azureBlobStorage", "dataverse"]:
        m = F.try_variant_get("e", f"$.target.{name}", "map<string,string>")
        fields = F.when(vname == name, F.map_filter(m, lambda k, v: v.isNotNull())).otherwise(fields)
    zero = shortcuts.ZERO_ID
    fields = F.when(
        (vname == "oneLake") & (F.try_element_at(fields, F.lit("workspaceId")) == zero),
        F.map_concat(
            F.map_filter(fields, lambda k, v: k != "workspaceId"),
            F.create_map(F.lit("workspaceId"), F.col("target_workspace_id")),
        ),
    ).otherwise(fields)
    return entries.select(
        "request_no",
        F.col("item_id").alias("lakehouseId"),
        F.try_variant_get("e", "$.path", "string").alias("path"),
        F.try_variant_get("e", "$.name", "string").alias("name"),
        ttype.alias("target_type"),
        shortcuts.target_object(ttype, fields).alias("target_json"),
    )


def deploy_lakehouse_shortcuts(spark: SparkSession, root: str, policy: str = "Abort") -> DataFrame:
    """Resulting shortcuts of every target lakehouse after creating the repository's shortcuts."""
    files = tables.repo_files(spark, root)
    plan = deploy.plan_deployment(files, tables.workspaces(spark, root), tables.artifacts(spark, root))
    requests = shortcut_requests_from_repository(files, plan)
    targets = requests.select("lakehouseId").distinct()
    existing = existing_shortcuts(tables.shortcuts(spark, root)).join(targets, "lakehouseId", "left_semi")
    return shortcuts.merge_shortcuts(existing, requests, policy)


def run_deploy_lakehouse_shortcuts(spark: SparkSession, root: str, output: str, policy: str = "Abort") -> DataFrame:
    """Write the resulting shortcut table of each target lakehouse, partitioned by lakehouse."""
    result = deploy_lakehouse_shortcuts(spark, root, policy)
    result.write.mode("overwrite").partitionBy("lakehouseId").parquet(output)
    return spark.read.parquet(output)


def parse_report_binding(spark: SparkSession, root: str) -> DataFrame:
    """Model binding of every repository report."""
    return reports.parse_report_binding(tables.repo_files(spark, root))


def rebind_reports_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Repository reports rebound by relative path to their models."""
    return reports.rebind_reports_by_path(tables.repo_files(spark, root))


def rebind_reports_by_connection(spark: SparkSession, root: str, service_root: str, schema_url: str) -> DataFrame:
    """Repository reports rebound by connection to their models in the target workspaces."""
    return reports.rebind_reports_by_connection(
        tables.repo_files(spark, root), tables.workspaces(spark, root), tables.artifacts(spark, root), service_root, schema_url
    )


def report_model_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every report, in repositories and in the service, linked to its catalog model."""
    a = tables.artifacts(spark, root)
    bindings = lineage.report_bindings(tables.repo_files(spark, root), tables.read_table(spark, root, "item_definitions"), a)
    return reports.report_model_lineage(bindings, tables.workspaces(spark, root), a)


def destination_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every dataflow destination and copy sink of the repositories resolved to a catalog item."""
    return lineage.destination_lineage(tables.repo_files(spark, root), tables.artifacts(spark, root))


def definition_drift(spark: SparkSession, root: str) -> DataFrame:
    """Files added, removed or changed between each deployed repository item and the service."""
    files = tables.repo_files(spark, root)
    plan = deploy.plan_deployment(files, tables.workspaces(spark, root), tables.artifacts(spark, root))
    defs = tables.read_table(spark, root, "item_definitions")
    pairs = plan.where(F.col("action") == "update").select("branch", "item_path", "item_id").join(
        defs.select(F.col("id").alias("item_id")), "item_id", "left_semi"
    )
    repo_parts = definitions.kept_files(files).select("branch", "item_path", "path", "content")
    return definitions.definition_drift(pairs, repo_parts, lineage.stored_parts(defs))
