"""Streaming jobs give the batch result whatever the arrival order, and resume without repeats."""

import datetime as dt
import glob
import os
import random
import shutil
import tempfile
from tenantkit.operators import operations
from tenantkit.sources import listings, tables
from tenantkit.streaming import outcomes
from tenantkit.streaming.listings import run_listings_stream
from tenantkit.streaming.outcomes import EVENT_SCHEMA, run_operation_outcomes_stream


def _shuffled_files(spark, df, per_file, seed):
    """Write the rows of ``df`` as many small parquet files in shuffled order; return the folder."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i : i + per_file], df.schema).coalesce(1).write.parquet(f"{staging}/part{i:06d}")
    flat = tempfile.mkdtemp(prefix="flat-", dir="/tmp")
    for j, f in enumerate(sorted(glob.glob(f"{staging}/*/part-*.parquet"))):
        shutil.copy(f, os.path.join(flat, f"f{j:05d}.parquet"))
    return flat


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_outcome_stream_equals_sessions(spark, sf001):
    events = tables.status_events(spark, sf001)
    source = _shuffled_files(spark, events, 250, seed=5)
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    streamed = run_operation_outcomes_stream(spark, sf001, work, events_dir=source, max_files_per_trigger=2)
    batch = operations.session_outcomes(events)
    assert _rows(streamed) == _rows(batch)
    again = run_operation_outcomes_stream(spark, sf001, work, events_dir=source)
    assert _rows(again) == _rows(batch)


def test_outcome_stream_keeps_late_events_over_several_runs(spark, sf001):
    def at(day, hour, minute):
        return dt.datetime(2026, 7, day, hour, minute)

    source = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")

    def run(*events):
        rows = spark.createDataFrame(list(events), "operation_id long, seq long, ts timestamp, status string")
        rows.coalesce(1).write.mode("append").parquet(source)
        return _rows(run_operation_outcomes_stream(spark, sf001, work, events_dir=source))

    half = dt.timedelta(minutes=30)
    first = (1, at(1, 10, 0), at(1, 10, 20) + half, "pending", None, 2)
    assert run((1, 1, at(1, 10, 0), "Running"), (1, 2, at(1, 10, 20), "Running")) == [first]
    # Exactly the gap later, so a session of its own; another operation begins.
    second = (1, at(1, 10, 50), at(1, 10, 50) + half, "failed", 4, 1)
    other = (2, at(25, 9, 0), at(25, 9, 0) + half, "succeeded", 1, 1)
    assert run((1, 4, at(1, 10, 50), "Paused"), (2, 1, at(25, 9, 0), "Succeeded")) == [first, second, other]
    # Over 20 days late: it joins the first two sessions into one and decides it.
    joined = (1, at(1, 10, 0), at(1, 10, 50) + half, "succeeded", 3, 3)
    assert run((1, 3, at(1, 10, 30), "Succeeded"), (2, 1, at(25, 9, 0), "Succeeded")) == [joined, other]


def test_outcome_stream_merges_its_tables(spark, sf001, monkeypatch):
    monkeypatch.setattr(outcomes, "MERGED_TABLES", 2)
    events = tables.status_events(spark, sf001).where("operation_id % 5 = 0")
    source = _shuffled_files(spark, events, events.count() // 6, seed=7)
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    streamed = run_operation_outcomes_stream(spark, sf001, work, events_dir=source, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(operations.session_outcomes(events))
    batches = outcomes.finished_batches(work)
    assert batches >= 6 and len(outcomes.summary_tables(work, batches)) == batches.bit_count()


def test_changed_outcomes_tell_each_session_once(spark, sf001):
    source = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")

    def run(*events):
        since = outcomes.finished_batches(work)
        rows = [(op, seq, dt.datetime(2026, 7, 1, hour, minute), status) for op, seq, hour, minute, status in events]
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_operation_outcomes_stream(spark, sf001, work, events_dir=source, end_of_input=False)
        changed = outcomes.changed_outcomes(spark, work, since).collect()
        return sorted((r.change, r.operation_id, r.session_start.hour, r.session_start.minute, r.outcome) for r in changed)

    assert run((1, 1, 10, 0, "Running"), (2, 1, 10, 20, "Succeeded")) == []
    assert run((3, 1, 10, 50, "Running")) == [("new", 1, 10, 0, "pending"), ("new", 2, 10, 20, "succeeded")]
    assert run((1, 2, 10, 10, "Failed"), (2, 0, 10, 15, "Running")) == [
        ("corrected", 1, 10, 0, "failed"), ("new", 2, 10, 15, "succeeded"), ("withdrawn", 2, 10, 20, None),
    ]
    assert run((3, 1, 10, 50, "Running")) == []


def test_listing_completed_in_a_later_run_appears_once(spark, sf001):
    source = tempfile.mkdtemp(prefix="pages-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")

    def run(page, body):
        row = ("gateways:1", "gateways", page, True, body)
        rows = spark.createDataFrame([row], "listing_id string, kind string, page_no int, ok boolean, body string")
        rows.coalesce(1).write.mode("append").parquet(source)
        out = run_listings_stream(spark, sf001, work, pages_path=source)
        return sorted((r.record, r.complete) for r in out.collect())

    assert run(0, '{"value": [{"id": 1}], "continuationToken": "t"}') == [('{"id":1}', False)]
    assert run(1, '{"value": [{"id": 2}]}') == [('{"id":1}', True), ('{"id":2}', True)]


def test_listing_stream_equals_batch(spark, odd):
    pages = tables.read_table(spark, odd, "listing_pages")
    source = _shuffled_files(spark, pages, 1, seed=2)
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    streamed = run_listings_stream(spark, odd, work, pages_path=source, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(listings.ingest_catalog_listings(pages))
