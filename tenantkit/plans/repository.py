"""Repository jobs: item paths, folders to create, deployment plans and upload payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.operators import definitions, deploy, hierarchy
from tenantkit.sources import file_tree, json_documents, tables
from tenantkit.sources.json_documents import read_json_documents as _read_json_documents


def split_item_path(spark: SparkSession, root: str, start_path: str | None = None) -> DataFrame:
    """Folder part, name and type of every repository item path."""
    return hierarchy.split_item_path(tables.repo_files(spark, root), start_path)


def branch_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Target workspace name of every repository project on every branch."""
    return deploy.branch_workspaces(tables.repo_files(spark, root))


def required_folders(spark: SparkSession, root: str) -> DataFrame:
    """Folders every repository tree needs, parents first."""
    return hierarchy.required_folders(tables.repo_files(spark, root))


def read_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON definition file of the repositories, read leniently and flagged."""
    return _read_json_documents(tables.repo_files(spark, root))


def quarantine_json_documents(spark: SparkSession, root: str, output: str) -> None:
    """Write readable documents and the locations of unreadable ones to separate tables."""
    docs = _read_json_documents(tables.repo_files(spark, root))
    docs.where("ok").write.mode("overwrite").parquet(f"{output}/json_documents")
    docs.where("not ok").select("branch", "item_path", "path").write.mode("overwrite").parquet(
        f"{output}/unreadable_json_documents"
    )


def discover_items(spark: SparkSession, root: str) -> DataFrame:
    """Every repository item directory with its type and manifest name, unreadable manifests flagged."""
    return deploy.discover_items(tables.repo_files(spark, root))


def plan_deployment(spark: SparkSession, root: str) -> DataFrame:
    """Create-or-update decision for every repository item directory."""
    return deploy.plan_deployment(
        tables.repo_files(spark, root), tables.workspaces(spark, root), tables.artifacts(spark, root)
    )


def plan_folders(spark: SparkSession, root: str) -> DataFrame:
    """Folder prefixes each deployment needs, existing or to create."""
    folders = tables.folders(spark, root)
    plan = plan_deployment(spark, root)
    return hierarchy.plan_folders(plan, hierarchy.folder_paths(folders), folders)


def pack_definitions(
    spark: SparkSession,
    root: str,
    exclude_paths: Sequence[str] = (),
    exclude_patterns: Sequence[str] = definitions.DEFAULT_EXCLUDE_PATTERNS,
) -> DataFrame:
    """Upload parts of every repository item."""
    return definitions.pack_definitions(tables.repo_files(spark, root), exclude_paths, exclude_patterns)


def _payloads(files: DataFrame) -> DataFrame:
    """Upload parts of the items on branches that deploy; files of other branches aren't packed."""
    return definitions.pack_definitions(files.where(deploy.branch_suffix(F.col("branch")).isNotNull()))


def deploy_repository(spark: SparkSession, root: str) -> DataFrame:
    """Decision, target folder and upload payload of every deployable repository item."""
    files = tables.repo_files(spark, root)
    plan = deploy.plan_deployment(files, tables.workspaces(spark, root), tables.artifacts(spark, root))
    return deploy.deploy_repository(plan, _payloads(files))


def run_deploy_repository(spark: SparkSession, root: str, output: str) -> dict[str, str]:
    """Prepare the whole deployment and write its tables under ``output``.

    Writes the folder plan (parents before children), the item plan with
    problems flagged, and the payload table. Returns the written locations.
    """
    files = tables.repo_files(spark, root)
    folders = tables.folders(spark, root)
    plan = deploy.plan_deployment(files, tables.workspaces(spark, root), tables.artifacts(spark, root))
    plan.write.mode("overwrite").parquet(f"{output}/plan")
    plan = spark.read.parquet(f"{output}/plan")
    hierarchy.plan_folders(plan, hierarchy.folder_paths(folders), folders).orderBy(
        "target_workspace_id", "depth", "folder_path"
    ).write.mode("overwrite").parquet(f"{output}/folders")
    plan.where("status <> 'ok'").write.mode("overwrite").parquet(f"{output}/problems")
    deploy.deploy_repository(plan, _payloads(files)).write.mode("overwrite").parquet(
        f"{output}/payloads"
    )
    return {k: f"{output}/{k}" for k in ("plan", "folders", "problems", "payloads")}


def promote_stage(
    spark: SparkSession, root: str, source_suffix: str = "-DEV", target_suffix: str = "-STG", item_ids=None
) -> DataFrame:
    """Target stage contents after promoting items from the source stage."""
    return deploy.promote_stage(
        tables.workspaces(spark, root), tables.artifacts(spark, root), source_suffix, target_suffix, item_ids
    )


def find_and_replace(spark: SparkSession, root: str, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Every repository file after the ordered replacement rules."""
    return definitions.find_and_replace(tables.repo_files(spark, root), rules)


def run_promote_stage(
    spark: SparkSession, root: str, output: str, source_suffix: str = "-DEV", target_suffix: str = "-STG", item_ids=None
) -> str:
    """Write the target stages' next contents as a table; target items are never removed."""
    promote_stage(spark, root, source_suffix, target_suffix, item_ids).write.mode("overwrite").parquet(output)
    return output


def read_definition_tree(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Every repository tree written below ``output`` and read back, with the files that had to be refused."""
    return file_tree.read_definition_tree(tables.repo_files(spark, root), output, deploy.DEPLOY_TYPE_ORDER)


def write_json_documents(spark: SparkSession, root: str, output: str, indent: int | None = None) -> DataFrame:
    """Every readable JSON definition file in one layout, written below ``output`` and read back."""
    return json_documents.write_json_documents(_read_json_documents(tables.repo_files(spark, root), indent), output)
