"""Jobs that write their results: files land under the root, reruns give the same bytes."""

import hashlib
import json
import os
import tempfile

from pyspark.sql import functions as F

from tenantkit.operators import metadata
from tenantkit.plans import exports, templates
from tenantkit.sources import tables
from tenantkit.sources.file_tree import read_file_tree, write_file_tree


def _digest(root):
    out = {}
    for current, _dirs, files in os.walk(root):
        for name in files:
            full = os.path.join(current, name)
            with open(full, "rb") as fh:
                out[os.path.relpath(full, root)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_export_definitions_writes_and_reruns(spark, sf001):
    root = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    rows = exports.run_export_definitions(spark, sf001, root)
    written = rows.where("status = 'written'").count()
    first = _digest(root)
    assert len(first) == written
    exports.run_export_definitions(spark, sf001, root)
    assert _digest(root) == first
    assert rows.where("status = 'no_definition'").count() > 0


def test_masked_tree_and_inventory(spark, sf001):
    out = tempfile.mkdtemp(prefix="masked-", dir="/tmp")
    written = templates.run_mask_repository_parameters(spark, sf001, out)
    files = tables.repo_files(spark, sf001).count()
    assert len(_digest(written["tree"])) == files
    assert spark.read.parquet(written["parameter_inventory"]).count() > 0


def test_refresh_rewrites_only_buckets_of_selected_partitions(spark, sf001):
    import datetime as dt

    mm = tables.model_metadata(spark, sf001)
    model_ids = [r.model_id for r in mm.where("rowset = 'PARTITIONS' and TableID is not null").select("model_id").distinct().orderBy("model_id").limit(2).collect()]
    path = tempfile.mkdtemp(prefix="partitions-", dir="/tmp") + "/stored"

    def stored():
        rows = metadata.stored_partitions(spark, path).read().select("*", "_metadata.file_path").collect()
        assert len({(r.model_id, r.ID) for r in rows}) == len(rows)
        return {(r.model_id, r.ID): (r.RefreshedTime, r.file_path) for r in rows}

    first, second = dt.datetime(2026, 12, 1), dt.datetime(2026, 1, 1)  # the later refresh may carry an earlier time
    everything = metadata.refresh_partitions(mm, model_ids, first, [])
    metadata.write_refreshed_partitions(everything, path)
    before = stored()
    assert set(before) == {(r.model_id, r.ID) for r in everything.collect()}
    assert {time for time, _ in before.values()} == {first}

    one = everything.where("table_name is not null").orderBy("model_id", "ID").first()
    selected = metadata.refresh_partitions(mm, [one.model_id], second, [(one.table_name, one.Name)])
    picked = {(r.model_id, r.ID) for r in selected.where("refreshed").collect()}
    assert picked and len(picked) < len(before)
    metadata.write_refreshed_partitions(selected, path)
    after = stored()
    assert {key: time for key, (time, _) in after.items()} == {key: second if key in picked else first for key in before}
    rewritten = {file for key, (_, file) in before.items() if key in picked}
    assert all((after[key][1] != file) == (file in rewritten) for key, (_, file) in before.items())


def test_scan_of_a_stored_dataset(spark):
    path = tempfile.mkdtemp(prefix="dataset-", dir="/tmp") + "/stored"
    spark.range(10).withColumn("part", F.col("id") % 2).repartition(1).write.partitionBy("part").parquet(path)
    found = {r.partition_dir.rpartition("/")[2]: (r.files, r.bytes > 0) for r in metadata.scan_stored_dataset(spark, path).collect()}
    assert found == {"part=0": (1, True), "part=1": (1, True)}


def test_tree_writer_keeps_odd_names_and_returns_refused_files(spark):
    # File names made up for the test.
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    names = ["a/b.txt", "c:d.txt", "e\\f.txt", ".platform", "Ärger .txt", "../escape.txt", "/abs.txt", "x/../y.txt", None]
    files = spark.createDataFrame([("p/N.Notebook", n, bytearray(b"x")) for n in names] + [("p/N.Notebook", "empty", bytearray())],
                                  "item_path string, path string, content binary")
    for _ in range(2):
        refused = write_file_tree(files, root)
        assert {r.path for r in refused.collect()} == {"../escape.txt", "/abs.txt", "x/../y.txt", None}
    back = {(r.item_path, r.path): bytes(r.content) for r in read_file_tree(spark, f"file://{root}", ["Notebook"]).collect()}
    assert back == {("p/N.Notebook", n): b"x" for n in names[:5]} | {("p/N.Notebook", "empty"): b""}
