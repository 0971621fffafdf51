"""Hand-worked cases for refresh selection, domains, report lineage, drift, destinations and shortcuts."""

import base64
import datetime as dt
import json

from tenantkit.operators import definitions, exports, lineage, metadata

ITEMS = "id string, displayName string, type string, description string, folderId string, workspaceId string, ord long"
WS = "id string, displayName string, description string, capacityId string, capacityRegion string, domainId string, ord long"
FILES = "branch string, item_path string, path string, content binary"
ROLES = (
    "id string, role string, principal struct<id:string, type:string, displayName:string, "
    "userDetails:struct<userPrincipalName:string>, groupDetails:struct<groupType:string, email:string>, "
    "servicePrincipalDetails:struct<aadAppId:string>>, scope string, scopeId string, ord long"
)
T0 = dt.datetime(2026, 7, 1)
T1 = dt.datetime(2027, 1, 1)


def test_refresh_partitions_selection(spark):
    mm = spark.createDataFrame(
        [
            ("m", "TABLES", 1, None, "Sales", None, T0),
            ("m", "TABLES", 2, None, "Stock", None, T0),
            ("m", "PARTITIONS", 10, 1, "p2025", T0, T0),
            ("m", "PARTITIONS", 11, 1, "p2026", None, T0),
            ("m", "PARTITIONS", 12, 2, "all", T0, T0),
            ("m", "PARTITIONS", 13, 99, "orphan", T0, T0),
            ("other", "PARTITIONS", 10, 1, "x", T0, T0),
        ],
        "model_id string, rowset string, ID long, TableID long, Name string, RefreshedTime timestamp, ModifiedTime timestamp",
    )
    got = {r.ID: (r.refreshed, r.RefreshedTime) for r in metadata.refresh_partitions(mm, ["m"], T1, [("Sales", "p2026"), ("Stock", None)]).collect()}
    assert got == {10: (False, T0), 11: (True, T1), 12: (True, T1), 13: (False, T0)}
    whole = {r.ID: r.refreshed for r in metadata.refresh_partitions(mm, ["m"], T1, []).collect()}
    assert whole == {10: True, 11: True, 12: True, 13: True}


def test_report_bindings_from_service_definitions(spark):
    pbir = json.dumps({"datasetReference": {"byConnection": {"connectionString": "Data Source=a/b/WS;initial catalog=M;semanticmodelid=id1"}}})
    defs = spark.createDataFrame(
        [("r1", [{"path": "definition.pbir", "payload": base64.b64encode(pbir.encode()).decode(), "payloadType": "InlineBase64"}]),
         ("n1", [{"path": "definition.pbir", "payload": base64.b64encode(pbir.encode()).decode(), "payloadType": "InlineBase64"}])],
        "id string, parts array<struct<path:string,payload:string,payloadType:string>>",
    )
    items = spark.createDataFrame([("r1", "R", "Report", None, None, "w", 1), ("n1", "N", "Notebook", None, None, "w", 2)], ITEMS)
    files = spark.createDataFrame([], FILES)
    got = [tuple(r) for r in lineage.report_bindings(files, defs, items).collect()]
    assert got == [("service", "r1", "byConnection", "WS", "M", "id1")]


def test_definition_drift_states(spark):
    pairs = spark.createDataFrame([("main", "p/A.Notebook", "i1")], "branch string, item_path string, item_id string")
    repo = spark.createDataFrame(
        [("main", "p/A.Notebook", "same.txt", b"x"), ("main", "p/A.Notebook", "diff.txt", b"new"), ("main", "p/A.Notebook", "repo.txt", b"r"),
         ("main", "p/A.Notebook", "bad.txt", b"b")],
        FILES,
    )
    parts = [("same.txt", "eA=="), ("diff.txt", "b2xk"), ("svc.txt", "cw=="), ("bad.txt", "@@@"), ("lost.txt", "@@@"), ("same.txt", "eQ==")]
    defs = spark.createDataFrame(
        [("i1", [{"path": p, "payload": pl, "payloadType": "InlineBase64"} for p, pl in parts])],
        "id string, parts array<struct<path:string,payload:string,payloadType:string>>",
    )
    got = {r.path: r.state for r in definitions.definition_drift(pairs, repo, lineage.stored_parts(defs)).collect()}
    assert got == {"same.txt": "same", "diff.txt": "changed", "repo.txt": "repo_only", "svc.txt": "service_only", "bad.txt": "changed", "lost.txt": "changed"}


def test_destination_lineage(spark):
    mashup = (
        'shared Q_DataDestination = let\n  A = S{[workspaceId = "ee-1"]}[Data],\n  B = A{[warehouseId = "a-1"]}[Data]\nin\n  B;\n'
        'shared P_DataDestination = let\n  A = S{[workspaceId = "ee-1"]}[Data],\n  B = A{[lakehouseId = "#{F_P_lakehouseId}#"]}[Data]\nin\n  B;\n'
        'shared Z_DataDestination = let\n  A = S{[workspaceId = "ee-1"]}[Data],\n  B = A{[lakehouseId = "bb-2"]}[Data]\nin\n  B;\n'
    )
    files = spark.createDataFrame([("main", "p/F.Dataflow", "mashup.pq", mashup.encode())], FILES)
    items = spark.createDataFrame([("a-1", "W", "Warehouse", None, None, "ee-1", 1)], ITEMS)
    got = sorted((r.position, r.target_id, r.target_type, r.found) for r in lineage.destination_lineage(files, items).collect())
    assert got == [(1, "a-1", "Warehouse", True), (2, None, None, False), (3, "bb-2", None, False)]


def test_lakehouse_metadata_files(spark):
    items = spark.createDataFrame(
        [("l1", "Lake", "Lakehouse", None, None, "w", 1), ("l2", "Lake_staging", "Lakehouse", None, None, "w", 2),
         ("t1", "Tbl", "Warehouse", None, None, "w2", 3)],
        ITEMS,
    )
    folders = spark.createDataFrame([], "id string, displayName string, parentFolderId string, workspaceId string, ord long")
    target = "type string, oneLake struct<workspaceId:string, itemId:string, path:string, connectionId:string>"
    sc = spark.createDataFrame(
        [("Tables", "b", ("OneLake", ("w", "l1", "Tables/x", None)), "w", "l1", 2),
         ("Tables", "a", ("OneLake", ("w2", "t1", "Tables/y", None)), "w", "l1", 1)],
        f"path string, name string, target struct<{target}>, workspaceId string, lakehouseId string, ord long",
    )
    rows = {(r.lakehouse_id, r.path): r.content for r in exports.lakehouse_metadata(items, folders, sc, "urn:s").collect()}
    assert set(rows) == {("l1", ".platform"), ("l1", "metadata.json"), ("l1", "shortcuts.metadata.json")}
    assert json.loads(rows[("l1", "metadata.json")]) == {}
    entries = json.loads(rows[("l1", "shortcuts.metadata.json")])
    assert [e["name"] for e in entries] == ["a", "b"]
    assert entries[0]["target"] == {"type": "OneLake", "oneLake": {"itemId": "t1", "path": "Tables/y", "workspaceId": "w2", "artifactType": "Warehouse"}}
    assert entries[1]["target"]["oneLake"]["workspaceId"] == "00000000-0000-0000-0000-000000000000"
    assert json.loads(rows[("l1", ".platform")])["metadata"] == {"type": "Lakehouse", "displayName": "Lake", "description": ""}
