"""Hand-worked cases for the reports on fixed ids and connections."""

import base64
import json

from tenantkit.operators import audit

from .test_more_jobs import FILES, ITEMS, WS

PRD, DEV, ITEM = (f"{k}abcdef0-0000-4000-8000-00000000000{k}" for k in (1, 2, 3))


def test_hardcoded_references(spark):
    workspaces = spark.createDataFrame([(PRD, "P-PRD", None, None, None, None, 1), (DEV, "P-DEV", None, None, None, None, 2)], WS)
    items = spark.createDataFrame([(ITEM, "L", "Lakehouse", None, None, DEV, 1)] * 2, ITEMS)
    text = f"{PRD} {PRD.upper()} {ITEM} a{ITEM} {ITEM}-1 {ITEM.replace('3', '4')}".encode()
    files = spark.createDataFrame(
        [("main", "P/N.Notebook", "x.txt", text), ("topic", "P/N.Notebook", "x.txt", PRD.encode()), ("main", "P/N.Notebook", "y.bin", b"\xff" + text)], FILES
    )
    found = {tuple(r) for r in audit.hardcoded_references(files, workspaces, items).collect()}
    place = ("P/N.Notebook", "x.txt")
    assert found == {
        ("main", *place, PRD, "workspace", PRD, 2, False),
        ("main", *place, ITEM, "item", DEV, 1, True),
        ("topic", *place, PRD, "workspace", PRD, 1, None),
    }


def test_connection_usage(spark):
    records = spark.createDataFrame(
        [("b", 0, '{"id": "c1", "displayName": "later"}'), ("a", 1, '{"id": "c1", "displayName": "first", "gatewayId": "g"}'), ("a", 2, '{"id": "c2"}'), ("a", 3, '{"id": null}')],
        "listing_id string, ord long, record string",
    )
    copy = {"typeProperties": {"source": {"datasetSettings": {"externalReferences": {"connection": "c1"}}}}}
    pipeline = json.dumps({"properties": {"activities": [{"name": "a", "typeProperties": {"activities": [copy, copy, {}]}}]}})
    part = {"path": "pipeline-content.json", "payload": base64.b64encode(pipeline.encode()).decode(), "payloadType": "InlineBase64"}
    definitions = spark.createDataFrame([("p", [part]), ("p", [part]), ("q", None)], "id string, parts array<struct<path:string,payload:string,payloadType:string>>")
    items = spark.createDataFrame([("p", "P", "DataPipeline", None, None, "w", 1)] * 2, ITEMS)
    shortcuts = spark.createDataFrame(
        [(1, "l", ("AmazonS3", ("c9",), None)), (2, "l", ("OneLake", ("c9",), ("",)))],
        "ord long, lakehouseId string, target struct<type:string, amazonS3:struct<connectionId:string>, oneLake:struct<connectionId:string>>",
    )
    found = {tuple(r) for r in audit.connection_usage(records, definitions, items, shortcuts).collect()}
    assert found == {
        ("c1", "p", "activity", 2, True, "first", "g"),
        ("c2", None, None, 0, True, None, None),
        ("c9", "l", "shortcut", 1, False, None, None),
    }
