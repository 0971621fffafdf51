"""Stored tables that updates change in part, and streams that stop at any point."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tenantkit.sources import tables
from tenantkit.sources.bucket_table import BucketTable
from tenantkit.streaming import listings


def _newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_updates_rewrite_only_their_buckets(spark):
    root = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    table = BucketTable(spark, root, "k long, v long", ["k"], buckets=8)
    assert table.read().isEmpty() and table.last_batch() == -1
    table.update(spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("v")), _newest, 0)
    before = table._version()["folders"]
    table.update(spark.createDataFrame([(3, 7), (3, 2), (200, 5)], "k long, v long"), _newest, 1)
    after = table._version()["folders"]
    assert {r.k: r.v for r in table.read().collect()} == {k: 1 for k in range(100)} | {3: 7, 200: 5}
    assert 1 <= sum(before[b] != after[b] for b in after) <= 2 and table.last_batch() == 1
    table.update(spark.createDataFrame([(3, 0)], "k long, v long"), lambda rows: rows.where("k < 0"), 2)  # its bucket becomes empty
    assert 0 < table.read().count() < 101 and len(table._version()["folders"]) == 7
    assert set(table.unused_folders()).isdisjoint(table._version()["folders"].values())


def test_listings_survive_stops_and_stray_pages(spark, monkeypatch):
    # Made-up pages: a listing in three batches, one that is never finished, and a stray page after a listing's end.
    page = lambda listing, number, record, token: (listing, "connections", number, True, f'{{"value": [{{"id": "{record}"}}], "continuationToken": {token}}}')
    batches = [[page("a", 1, "a1", "null"), page("b", 0, "b0", '"t"')], [page("a", 0, "a0", '"t"')], [page("a", 2, "stray", "null"), page("a", 0, "a0", '"t"')]]
    folder = tempfile.mkdtemp(prefix="listings-", dir="/tmp")
    waiting = listings.waiting_pages(spark, f"{folder}/waiting", buckets=2)
    for number, rows in enumerate(batches):
        pages = spark.createDataFrame(rows, listings.PAGE_SCHEMA)
        with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
            stopped.setattr(BucketTable, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            listings.ingest_pages(waiting, f"{folder}/records", pages, number)
        for _ in range(2):
            listings.ingest_pages(waiting, f"{folder}/records", pages, number)
    found = listings.read_records(spark, folder).collect()
    assert sorted((r.listing_id, r.ord, r.record, r.complete) for r in found) == [("a", 0, '{"id":"a0"}', True), ("a", 1, '{"id":"a1"}', True)]
    assert sorted((r.listing_id, r.page_no) for r in waiting.read().collect()) == [("a", None), ("b", 0)]
