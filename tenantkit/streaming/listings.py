"""Listing pages ingested as they land; each listing's records are emitted once its end is known.

Pages arrive in any order. A listing is decided when every page before its
first tokenless page, or before its first failed page, has arrived: later
pages cannot change its records. Pages of open listings wait in a stored table
in hash buckets. Each micro-batch reads and rewrites only the buckets of its own
listings, and appends the records of those that it decides to the record table,
partitioned by kind. Of a decided listing only its id is kept. Listings still
undecided when the input ends are emitted as incomplete, exactly as the batch
ingestion cuts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.session import require_checkpoint_dir
from tenantkit.sources import listings, storage, tables
from tenantkit.sources.bucket_table import BucketTable

PAGE_SCHEMA = "listing_id string, kind string, page_no int, ok boolean, body string"
RECORD_COLUMNS = ["listing_id", "kind", "ord", "record", "complete"]


def waiting_pages(spark: SparkSession, folder: str, buckets: int = 64) -> BucketTable:
    """Pages of open listings, and a row without page_no for every decided one."""
    return BucketTable(spark, folder, PAGE_SCHEMA, ["listing_id"], buckets)


def decided_listings(pages: DataFrame) -> DataFrame:
    """Listings whose end is known from the pages seen so far."""
    summary = listings.listing_summary(pages)
    end = F.least(F.coalesce(F.col("last_page"), F.lit(1 << 30)), F.coalesce(F.col("bad_page"), F.lit(1 << 30)))
    gap = F.coalesce(F.col("gap_page"), F.lit(1 << 30))
    return summary.where((end < (1 << 30)) & (end < gap)).select("listing_id")


def ingest_pages(waiting: BucketTable, records_dir: str, pages: DataFrame, batch: int) -> None:
    """Add some pages; write the records of the listings they decide below ``records_dir``.

    A batch that was stopped before its end can run again; one that was
    finished is left as it is.
    """
    if batch <= waiting.last_batch():
        return
    pages = pages.select(*[f.split()[0] for f in PAGE_SCHEMA.split(", ")])
    mine = waiting.read_like(pages).join(pages.select("listing_id").distinct(), "listing_id", "left_semi")
    known = mine.where("page_no is null").select("listing_id")
    open_pages = mine.where("page_no is not null").unionByName(pages).join(known, "listing_id", "left_anti")
    require_checkpoint_dir(pages.sparkSession)
    ready = decided_listings(open_pages).checkpoint()
    records = listings.ingest_catalog_listings(open_pages.join(ready, "listing_id", "left_semi"))
    records.write.mode("overwrite").partitionBy("kind").parquet(storage.join(records_dir, f"batch_id={batch}"))

    def keep_open(rows: DataFrame) -> DataFrame:
        decided = rows.where("page_no is null").select("listing_id").union(ready).distinct()
        marks = [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in PAGE_SCHEMA.split(", ")[1:])]
        left = rows.where("page_no is not null").join(decided, "listing_id", "left_anti").dropDuplicates(["listing_id", "page_no"])
        return left.unionByName(decided.select("listing_id", *marks))

    waiting.update(pages, keep_open, batch)


def run_listings_stream(
    spark: SparkSession,
    root: str,
    work_dir: str,
    pages_path: str | None = None,
    max_files_per_trigger: int | None = None,
    end_of_input: bool = True,
) -> DataFrame:
    """Ingest listing pages as a stream and return the record table.

    ``work_dir`` (a shared folder) holds the checkpoint, the waiting pages and
    the record tables; rerunning with the same ``work_dir`` resumes from the
    checkpoint without losing or repeating records. With ``end_of_input`` the
    listings still open are emitted as incomplete.
    """
    source = pages_path or tables.table_path(root, "listing_pages")
    waiting = waiting_pages(spark, storage.join(work_dir, "waiting"))
    records_dir = storage.join(work_dir, "records")
    stream = tables.read_table_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda pages, batch: ingest_pages(waiting, records_dir, pages, batch))
        .option("checkpointLocation", storage.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if end_of_input and waiting.last_batch() >= 0:
        # Also without rows: listings that were open after the last run may be complete by now.
        rest = listings.ingest_catalog_listings(waiting.read().where("page_no is not null"))
        rest.write.mode("overwrite").partitionBy("kind").parquet(storage.join(work_dir, "records_at_end"))
    return read_records(spark, work_dir)


def read_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """All records emitted so far by the stream under ``work_dir``."""
    parts = []
    for d in ("records", "records_at_end"):
        path = storage.join(work_dir, d)
        if storage.has_data_files(spark, path):
            parts.append(spark.read.parquet(path).select(*RECORD_COLUMNS))
    if not parts:
        return spark.createDataFrame([], "listing_id string, kind string, ord bigint, record string, complete boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
