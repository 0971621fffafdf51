"""Snapshot tables of a tenant, read from a folder of Parquet files.

Every table is ``<root>/<name>.parquet``. Listings of the service overlap
between pages, so some tables contain repeated rows; a repeat is always an
identical copy of a row with the same key. Copies are therefore removed where
it is cheapest: ``artifacts`` and ``catalog_changes`` are returned as stored
and each operator drops copies after its own filters and projections, so
filters reach the Parquet scan and only the rows an operator keeps are
shuffled. Tables whose rows are never repeated (role assignments, shortcuts,
repository files) are read as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantkit.session import keep_unions_whole

TABLE_NAMES = (
    "workspaces",
    "deleted_workspaces",
    "folders",
    "artifacts",
    "role_assignments",
    "shortcuts",
    "item_definitions",
    "repo_files",
    "environment_values",
    "run_history",
    "status_events",
    "model_metadata",
    "listing_pages",
    "catalog_changes",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table as stored."""
    keep_unions_whole(spark)
    return spark.read.parquet(table_path(root, name))


def workspaces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workspaces")


def folders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "folders")


def artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items as listed; copies of an item (same id) are identical rows."""
    return read_table(spark, root, "artifacts")


def role_assignments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "role_assignments")


def shortcuts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shortcuts")


def item_definitions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_definitions").dropDuplicates(["id"])


def repo_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_files")


def run_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_history").dropDuplicates(["id"])


def status_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw status events; operators that need distinct checks remove copies themselves."""
    return read_table(spark, root, "status_events")


def model_metadata(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_metadata").dropDuplicates(["model_id", "rowset", "ID"])


def listing_pages(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """The distinct pages of all listings, or of those of one kind."""
    pages = read_table(spark, root, "listing_pages")
    if kind is not None:
        pages = pages.where(pages["kind"] == kind)
    return pages.dropDuplicates(["listing_id", "page_no"])


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change log as stored; a replayed change is an identical copy (same ord)."""
    return read_table(spark, root, "catalog_changes")


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder, or a single table file, read as a file stream.

    A folder streams all its files; a single file streams its parent folder
    restricted to that file name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)
