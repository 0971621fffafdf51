"""The catalog snapshot kept current from the change log read as a stream.

The snapshot is stored as a table in hash buckets, with one row for each entity:
its state in the first catalog and the handful of "latest" values of
:func:`tenantkit.operators.changes.change_aggregates`. These merge in any order,
and a repeated change counts once. So a micro-batch rewrites the buckets of the
entities it names and nothing else, and running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.operators import changes as ops
from tenantkit.sources import storage, tables
from tenantkit.sources.bucket_table import BucketTable

_FIELDS = ["workspaceId", "displayName", "description", "folderId", "type"]
_FIRST = f"struct<{', '.join(f'{f}: string' for f in _FIELDS)}>"
_LATEST = {"life": f"struct<ord: bigint, op: string, {', '.join(f'{f}: string' for f in _FIELDS)}>"} | {
    name: f"struct<ord: bigint, {field}: string>" for name, field in (("name_upd", "displayName"), ("desc_upd", "description"), ("move", "folderId"))
}
STORED = f"entity string, id string, first {_FIRST}, " + ", ".join(f"{k} {v}" for k, v in _LATEST.items()) + ", max_ord bigint"


def catalog_table(spark: SparkSession, folder: str, buckets: int = 64) -> BucketTable:
    """The stored catalog below ``folder``."""
    return BucketTable(spark, folder, STORED, ["entity", "id"], buckets)


def _merge(rows: DataFrame) -> DataFrame:
    first = rows.groupBy("entity", "id").agg(
        F.max("first").alias("first"), *(F.max_by(k, f"{k}.ord").alias(k) for k in _LATEST), F.max("max_ord").alias("max_ord")
    )
    return first.select("entity", "id", "first", *_LATEST, "max_ord")


def start_catalog(table: BucketTable, snapshot: DataFrame) -> None:
    """Store a first catalog (columns of ``catalog_snapshot``); copies of an entity count once."""
    empty = [F.lit(None).cast(kind).alias(k) for k, kind in _LATEST.items()]
    rows = snapshot.select("entity", "id", F.struct(*_FIELDS).cast(_FIRST).alias("first"), *empty, F.lit(None).cast("bigint").alias("max_ord"))
    table.update(rows, _merge, -1)


def apply_batch(table: BucketTable, changes: DataFrame, batch: int) -> None:
    """Merge some changes into the stored catalog; only the buckets of their entities are rewritten."""
    found = ops.change_aggregates(changes).withColumn("first", F.lit(None).cast(_FIRST))
    table.update(found.select("entity", "id", "first", *_LATEST, "max_ord"), _merge, batch)


def current_snapshot(table: BucketTable) -> DataFrame:
    """The catalog after all changes so far."""
    return ops.resolve_entities(table.read().withColumn("_present", F.col("first").isNotNull()).select("*", "first.*").drop("first"))


def run_catalog_changes_stream(
    spark: SparkSession,
    root: str,
    work_dir: str,
    changes_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the changes that are new since the last run and return the resulting snapshot.

    ``work_dir`` (a shared folder) holds the checkpoint and the stored catalog.
    The first run stores the catalog in ``root`` as its start.
    """
    table = catalog_table(spark, storage.join(work_dir, "catalog"))
    if not storage.exists(spark, storage.join(work_dir, "catalog/versions")):
        start_catalog(table, ops.catalog_snapshot(tables.artifacts(spark, root), tables.folders(spark, root)))
    source = changes_dir or tables.table_path(root, "catalog_changes")
    stream = tables.read_table_stream(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda batch, number: apply_batch(table, batch, number))
        .option("checkpointLocation", storage.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_snapshot(table)
