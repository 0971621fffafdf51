"""Templating jobs over the repository trees of the tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantkit.operators import dataflows, models, notebooks, parameters, pipelines
from tenantkit.sources import tables


def extract_model_parameters(spark: SparkSession, root: str) -> DataFrame:
    return models.extract_model_parameters(tables.repo_files(spark, root))


def mask_model_parameters(spark: SparkSession, root: str) -> DataFrame:
    return models.mask_model_parameters(tables.repo_files(spark, root))


def extract_notebook_parameters(spark: SparkSession, root: str) -> DataFrame:
    return notebooks.extract_notebook_parameters(tables.repo_files(spark, root))


def mask_notebook_parameters(spark: SparkSession, root: str) -> DataFrame:
    return notebooks.mask_notebook_parameters(tables.repo_files(spark, root))


def extract_activity_variables(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.extract_activity_variables(tables.repo_files(spark, root))


def mask_activity_variables(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.mask_activity_variables(tables.repo_files(spark, root))


def extract_dataflow_variables(spark: SparkSession, root: str) -> DataFrame:
    return dataflows.extract_dataflow_variables(tables.repo_files(spark, root))


def mask_dataflow_variables(spark: SparkSession, root: str) -> DataFrame:
    return dataflows.mask_dataflow_variables(tables.repo_files(spark, root))


def parameter_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every environment-specific value of the repositories."""
    return parameters.parameter_inventory(tables.repo_files(spark, root))


def mask_repository_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Every repository tree as a template with placeholders."""
    return parameters.mask_repository_parameters(tables.repo_files(spark, root))


def run_mask_repository_parameters(spark: SparkSession, root: str, output: str) -> dict[str, str]:
    """Write the masked trees and, beside them, the parameter inventory of the unmasked files."""
    from tenantkit.sources.file_tree import write_file_tree

    files = tables.repo_files(spark, root)
    masked = parameters.mask_repository_parameters(files)
    write_file_tree(masked.selectExpr("concat(branch, '/', item_path) AS item_path", "path", "content"), f"{output}/tree")
    parameters.parameter_inventory(files).write.mode("overwrite").parquet(f"{output}/parameter_inventory")
    return {"tree": f"{output}/tree", "parameter_inventory": f"{output}/parameter_inventory"}


def run_fill_repository_parameters(spark: SparkSession, templated_root: str, values: DataFrame, output: str) -> str:
    """Fill a stored templated tree (a repo_files table under ``templated_root``) from a table of values; write it."""
    from tenantkit.sources.file_tree import write_file_tree

    filled = parameters.fill_repository_parameters(tables.repo_files(spark, templated_root), values)
    write_file_tree(filled.selectExpr("concat(branch, '/', item_path) AS item_path", "path", "content"), output)
    return output


def release_repository(spark: SparkSession, root: str) -> DataFrame:
    """Every repository branch filled with the values supplied for the environment it is released to."""
    return parameters.release_repository(tables.repo_files(spark, root), tables.read_table(spark, root, "environment_values"))


def run_release_repository(spark: SparkSession, root: str, output: str) -> dict[str, str]:
    """Store the released files, write each branch's tree from them, and list the placeholders left without a value."""
    from tenantkit.sources.file_tree import write_file_tree

    release_repository(spark, root).write.mode("overwrite").parquet(f"{output}/files")
    released = spark.read.parquet(f"{output}/files")
    write_file_tree(released.selectExpr("concat(branch, '/', item_path) AS item_path", "path", "content"), f"{output}/tree")
    parameters.unfilled_placeholders(released).write.mode("overwrite").parquet(f"{output}/unfilled")
    return {name: f"{output}/{name}" for name in ("files", "tree", "unfilled")}
