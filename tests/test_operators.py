"""Operators checked against brute-force versions and hand-worked cases on rows built here."""

import base64
import datetime as dt
import json
import os
import random
import tempfile

import pytest

from tenantkit.operators import definitions, operations
from tenantkit.sources import file_tree, json_documents, listings

FOLDERS = "id string, displayName string, parentFolderId string, workspaceId string, ord long"


def _brute_paths(rows):
    by = {(r[3], r[0]): r for r in rows}
    out = {}
    for ws, fid in by:
        path, depth, node, seen = by[(ws, fid)][1], 0, by[(ws, fid)], set()
        while True:
            parent = node[2]
            if parent in (None, ""):
                out[fid] = (path, depth)
                break
            if (ws, parent) not in by:
                out[fid] = ("/" + path, depth + 1)
                break
            if parent in seen or parent == fid:
                out[fid] = (None, None)
                break
            seen.add(parent)
            node = by[(ws, parent)]
            path = node[1] + "/" + path
            depth += 1
    return out


CHANGES = (
    "ord long, ts timestamp, op string, entity string, id string, scope string, scopeId string, "
    "displayName string, description string, folderId string, type string, role string, version string"
)


def _brute_apply(initial, log):
    state = {(e["entity"], e["id"]): dict(e, last_ord=None) for e in initial}
    seen = set()
    for c in sorted(log, key=lambda c: c["ord"]):
        if c["ord"] in seen or c["entity"] not in ("item", "folder"):
            continue
        seen.add(c["ord"])
        key = (c["entity"], c["id"])
        if c["op"] == "create":
            state[key] = dict(entity=c["entity"], id=c["id"], workspaceId=c["scopeId"], displayName=c["displayName"],
                              description=c["description"], folderId=c["folderId"], type=c["type"], last_ord=c["ord"])
        elif key in state:
            s = state[key]
            if c["op"] == "update":
                if c["displayName"] not in (None, ""):
                    s["displayName"] = c["displayName"]
                if c["description"] not in (None, ""):
                    s["description"] = c["description"]
                s["last_ord"] = c["ord"]
            elif c["op"] == "move":
                s["folderId"] = c["folderId"]
                s["last_ord"] = c["ord"]
            elif c["op"] == "delete":
                del state[key]
    return state


def _brute_outcome(statuses):
    checks = statuses[:11]
    for i, s in enumerate(checks, start=1):
        if s == "Succeeded":
            return "succeeded", i
        if s in ("Failed", "Undefined"):
            return "failed", i
        if i == 1 and s not in ("Running", "NotStarted"):
            return "failed", i
    return ("timeout" if len(checks) >= 11 else "pending"), len(checks)


def test_operation_outcomes_cases(spark):
    cases = {
        1: ["Running", "Paused", "Succeeded"],
        2: ["Paused", "Succeeded"],
        3: ["Running"] * 11 + ["Succeeded"],
        4: ["Running", None, "Failed"],
        5: ["NotStarted", "running", "Running "],
        6: [None],
        7: ["Undefined"],
    }
    rows = []
    for op, sts in cases.items():
        for i, s in enumerate(sts):
            rows.append((op, i * 3, dt.datetime(2026, 7, 1, 0, i), s))
            if i % 2:
                rows.append((op, i * 3, dt.datetime(2026, 7, 1, 0, i), s))  # delivered twice
    df = spark.createDataFrame(rows, "operation_id long, seq long, ts timestamp, status string")
    got = {r.operation_id: (r.outcome, r.checks, r.reason) for r in operations.operation_outcomes(df).collect()}
    for op, sts in cases.items():
        outcome, n = _brute_outcome(sts)
        assert got[op][:2] == (outcome, n), op
    assert got[2][2] == "unknown_status"
    assert got[1][2] == "status"
    assert got[3][2] is None


def _pages_table(spark, rows):
    return spark.createDataFrame(rows, "listing_id string, kind string, page_no int, ok boolean, body string")


def page(vals, tok, key="value"):
    return json.dumps({key: vals, "continuationToken": tok})


def test_ingest_listings_cut_rules(spark):
    rows = [
        ("a", "connections", 0, True, page([{"id": 1}], "t")),
        ("a", "connections", 1, True, page([{"id": 2}, {"id": 3}], None)),
        ("a", "connections", 2, True, page([{"id": 9}], None)),
        ("a", "connections", 1, True, page([{"id": 2}, {"id": 3}], None)),
        ("b", "gateways", 0, True, page([{"id": 1}], "t")),
        ("b", "gateways", 1, False, None),
        ("b", "gateways", 2, True, page([{"id": 5}], None)),
        ("c", "domains", 0, True, page([{"id": "d"}], "t", "domains")),
        ("c", "domains", 2, True, page([{"id": "e"}], None, "domains")),
        ("d", "capacities", 0, True, "<html>busy</html>"),
        ("e", "connections", 0, True, page([], None)),
    ]
    got = sorted((r.listing_id, r.ord, r.record and json.loads(r.record), r.complete)
                 for r in listings.ingest_catalog_listings(_pages_table(spark, rows)).collect())
    assert got == sorted([
        ("a", 0, {"id": 1}, True), ("a", 1, {"id": 2}, True), ("a", 2, {"id": 3}, True),
        ("b", 0, {"id": 1}, False),
        ("c", 0, {"id": "d"}, False),
        ("d", None, None, False),
    ], key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def test_flatten_records(spark):
    rec = json.dumps({"id": 1, "p": {"q": {"r": 2}, "e": {}}, "tags": [{"k": 1}], "a_b": 1, "a": {"b": 3}, "n": None})
    df = spark.createDataFrame([("l", 0, rec)], "listing_id string, ord long, record string")
    got = {r.column: r.value for r in listings.flatten_records(df).collect()}
    assert set(got) == {"id", "p_q_r", "tags", "a_b", "n"}
    assert json.loads(got["tags"]) == [{"k": 1}]
    assert got["a_b"] == "3"
    assert got["n"] is None


def test_read_json_documents_lenient(spark):
    # Made-up definition files with the accepted relaxations and with real defects.
    rows = [
        ("m", "p/A.Notebook", ".platform", b'\xef\xbb\xbf{"metadata": {"displayName": "A"}}'),
        ("m", "p/B.Notebook", ".platform", b"{metadata: {'displayName': 'B'} // note\n /* c */}"),
        ("m", "p/C.Notebook", ".platform", b'{"metadata": {"displayName": "C"},}'),
        ("m", "p/D.Notebook", ".platform", b'{"metadata": {"displayName": "D"'),
        ("m", "p/E.Notebook", ".platform", b"\xff\xfe{}"),
        ("m", "p/E.Notebook", "notebook-content.py", b"{}"),
        ("m", "p/R.Report", "definition.pbir", b"[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "branch string, item_path string, path string, content binary")
    got = {(r.item_path, r.path): (r.ok, r.document and json.loads(r.document)) for r in json_documents.read_json_documents(df).collect()}
    assert got[("p/A.Notebook", ".platform")] == (True, {"metadata": {"displayName": "A"}})
    assert got[("p/B.Notebook", ".platform")] == (True, {"metadata": {"displayName": "B"}})
    assert got[("p/C.Notebook", ".platform")] == (False, None)
    assert got[("p/D.Notebook", ".platform")] == (False, None)
    assert got[("p/E.Notebook", ".platform")] == (False, None)
    assert got[("p/R.Report", "definition.pbir")] == (True, [1, 2])
    assert ("p/E.Notebook", "notebook-content.py") not in got


def test_pack_unpack_and_file_tree_round_trip(spark):
    rows = [
        ("main", "p/A.Notebook", ".platform", b"{}"),
        ("main", "p/A.Notebook", "empty.txt", b""),
        ("main", "p/A.Notebook", "z/b.bin", bytes(range(256)) * 3),
        ("main", "p/A.Notebook", ".pbi/cache.abf", b"cache"),
        ("main", "p/A.Notebook", "sub/.pbi/localSettings.json", b"{}"),
        ("main", "p/B.Report", "Übersicht.json", "ä".encode()),
    ]
    files = spark.createDataFrame(rows, "branch string, item_path string, path string, content binary")
    packed = definitions.pack_definitions(files).collect()
    kept = {(r.item_path, r.path): r for r in packed}
    assert ("p/A.Notebook", ".pbi/cache.abf") not in kept
    assert ("p/A.Notebook", "sub/.pbi/localSettings.json") not in kept
    a_parts = sorted((r.part_index, r.path) for r in packed if r.item_path == "p/A.Notebook")
    assert a_parts == [(0, ".platform"), (1, "empty.txt"), (2, "z/b.bin")]
    for (item, path), r in kept.items():
        assert "\n" not in r.payload
        original = next(c for b, i, p, c in rows if (i, p) == (item, path))
        assert base64.b64decode(r.payload) == original

    defs = spark.createDataFrame(
        [("i1", [{"path": r.path, "payload": r.payload, "payloadType": r.payloadType} for r in packed if r.item_path == "p/A.Notebook"]
               + [{"path": "../escape", "payload": "AAAA", "payloadType": "InlineBase64"},
                  {"path": "bad", "payload": "@@", "payloadType": "InlineBase64"}]),
         ("i2", None)],
        "id string, parts array<struct<path:string,payload:string,payloadType:string>>",
    )
    items = spark.createDataFrame([("i1", "w", "w/A.Notebook"), ("i2", "w", "w/B.Notebook"), ("i3", "w", "w/C.Notebook")],
                                  "item_id string, workspaceId string, item_path string")
    out = definitions.unpack_definitions(items, defs)
    status = {(r.item_id, r.path): r.status for r in out.collect()}
    assert status[("i1", "../escape")] == "rejected_path"
    assert status[("i1", "bad")] == "bad_payload"
    assert status[("i2", None)] == "no_definition"
    assert status[("i3", None)] == "no_definition"

    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    file_tree.write_file_tree(out.where("status = 'written'"), root)
    file_tree.write_file_tree(out.where("status = 'written'"), root)
    back = {(r.item_path, r.path): bytes(r.content) for r in file_tree.read_file_tree(spark, root, ["Notebook"]).collect()}
    assert back == {("w/A.Notebook", p): c for b, i, p, c in rows if i == "p/A.Notebook" and (i, p) in kept}
    assert not os.path.exists(os.path.join(os.path.dirname(root), "escape"))


def test_find_and_replace(spark):
    rows = [
        ("m", "p/A.Notebook", "notebook-content.py", b'spark.read.table("t1")\r\nspark.read.table("t2")\r\n'),
        ("m", "p/A.Notebook", "logo.png", b"\x89PNG\xff\x00table"),
        ("m", "p/B.Report", "report.json", b"table"),
    ]
    df = spark.createDataFrame(rows, "branch string, item_path string, path string, content binary")
    rules = [(r"\.Notebook/", r'table\("(\w+)"\)', r'table("dbo.$1")'), (r"\.Notebook/", r"dbo\.t1", "dbo.T1")]
    got = {r.path: (bytes(r.content), r.changed) for r in definitions.find_and_replace(df, rules).collect()}
    assert got["notebook-content.py"] == (b'spark.read.table("dbo.T1")\r\nspark.read.table("dbo.t2")\r\n', True)
    assert got["logo.png"] == (b"\x89PNG\xff\x00table", False)
    assert got["report.json"] == (b"table", False)


PBIR = json.dumps({"version": "4.0", "datasetReference": {"byConnection": {"connectionString":
       "Data Source=bi://host/v1.0/myorg/Sales-DEV;initial catalog=Revenue;semanticmodelid=m1"}}})


def _brute_merge(existing, requests, policy):
    cur = {k: ("existing", None, v) for k, v in existing.items()}
    rejected = []
    for no, key, val in requests:
        clash = key in cur
        if policy == "Abort":
            if clash:
                rejected.append((key, no, val))
            else:
                cur[key] = ("created", no, val)
        elif policy in ("CreateOrOverwrite", "OverwriteOnly"):
            if clash:
                cur[key] = ("overwritten", no, val)
            elif policy == "CreateOrOverwrite":
                cur[key] = ("created", no, val)
            else:
                rejected.append((key, no, val))
        else:
            if not clash:
                cur[key] = ("created", no, val)
            else:
                k = 1
                while (key[0], key[1], f"{key[2]}_{k}") in cur:
                    k += 1
                cur[(key[0], key[1], f"{key[2]}_{k}")] = ("renamed", no, val)
    out = {(k, v[1], v[0]) for k, v in cur.items()} | {(k, no, "rejected") for k, no, _ in rejected}
    return out


def test_number_rows_matches_sorted_positions(spark):
    from tenantkit.functions.numbering import number_rows

    rng = random.Random(5)
    rows = [(rng.randrange(50), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, k string")
    got = {(r.a, r.k): r.n for r in number_rows(df, ["a", "k"], "n", partitions=7).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == expected


def test_rank_within_groups_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tenantkit.functions.numbering import rank_within_groups

    rng = random.Random(17)
    # One hot key holds most rows; null keys and null order values are included.
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, 1, 2, 3, 4]), f"r{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, id string")
    order = [F.col("t").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_within_groups(df, ["k"], order, "rank", partitions=5).collect()}
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert got == want


def test_number_rows_when_branches_plan_differently(spark, sf01):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tenantkit.functions.numbering import number_rows
    from tenantkit.sources import tables

    # Deduplicated input with pruned columns: the sizes and the numbering read
    # the same rows only if the numbering materializes its partitions once.
    items = tables.artifacts(spark, sf01).dropDuplicates(["id"]).select("ord", "displayName")
    got = {r.ord: r.n for r in number_rows(items, ["ord"], "n").collect()}
    want = {r.ord: r.n for r in items.withColumn("n", F.row_number().over(Window.orderBy("ord"))).collect()}
    assert got == want
