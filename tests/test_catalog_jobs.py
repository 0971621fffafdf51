"""Name resolution, deployment planning and configuration documents on rows built here."""

import json

from tenantkit.operators import catalog, exports

WS = "id string, displayName string, description string, capacityId string, capacityRegion string, domainId string, ord long"
ITEMS = "id string, displayName string, type string, description string, folderId string, workspaceId string, ord long"
UUID_A = "6f1c2d3e-4a5b-4c6d-8e9f-0a1b2c3d4e5f"
UUID_B = "{urn:uuid:6F1C2D3E4A5B4C6D8E9F0A1B2C3D4E5F}"
UUID_UPPER_PREFIX = "URN:UUID:6F1C2D3E4A5B4C6D8E9F0A1B2C3D4E5F"


def test_resolve_names(spark):
    ws = spark.createDataFrame(
        [("w1", "Sales", None, None, None, None, 2), ("w0", "Sales", None, None, None, None, 1), (UUID_A, "Ops", None, None, None, None, 3)], WS
    )
    items = spark.createDataFrame(
        [
            ("i1", "Load", "Notebook", None, None, "w1", 5),
            ("i2", "Load", "Report", None, None, "w1", 4),
            ("i3", "Load.v2", "Notebook", None, None, "w1", 6),
            ("i1", "Load", "Notebook", None, None, "w1", 5),
        ],
        ITEMS,
    )
    refs = spark.createDataFrame(
        [
            (1, "workspace", None, "Sales"),
            (2, "workspace", None, UUID_A),
            (3, "item", "w1", "Load"),
            (4, "item", "w1", "Load.Notebook"),
            (5, "item", "w1", "Load.v2"),
            (6, "item", "w1", "load"),
            (7, "workspace", None, "urn:uuid:00000000-0000-0000-0000-000000000000"),
        ],
        "ref_no int, kind string, workspace_id string, reference string",
    )
    got = {r.ref_no: (r.resolved_id, r.name) for r in catalog.resolve_names(ws, items, refs).collect()}
    assert got[1] == ("w0", "Sales")
    assert got[2] == (UUID_A, "Ops")
    assert got[3] == ("i2", "Load")
    assert got[4] == ("i1", "Load")
    assert got[5] == ("i3", "Load.v2")
    assert got[6] == (None, None)
    assert got[7] == ("urn:uuid:00000000-0000-0000-0000-000000000000", None)


def test_classify_identifier_spellings(spark):
    df = spark.createDataFrame(
        [(UUID_A,), (UUID_B,), (UUID_UPPER_PREFIX,), ("6f1c2d3e",), ("Sales-DEV",), (UUID_A + "\n",)], "v string"
    )
    from tenantkit.functions.identifiers import is_identifier

    got = {r.v: r.is_id for r in df.select("v", is_identifier(df.v).alias("is_id")).collect()}
    assert got[UUID_A] and got[UUID_B]
    assert not got[UUID_UPPER_PREFIX]
    assert not got["6f1c2d3e"] and not got["Sales-DEV"] and not got[UUID_A + "\n"]


def _manifest(name):
    return json.dumps({"metadata": {"type": "Notebook", "displayName": name}}).encode()


def test_tenant_config_document(spark):
    ws = spark.createDataFrame([("w1", "Sales", None, "c1", None, None, 1)], WS)
    roles = spark.createDataFrame(
        [
            ("u1", "Admin", ("u1", "User", None, ("u@x",), None, None), "Workspace", "w1", 2),
            ("g1", "Viewer", ("g1", "Group", "Team", None, None, None), "Workspace", "w1", 1),
            ("x1", "Member", ("x1", None, "X", None, None, None), "Workspace", "w1", 3),
        ],
        "id string, role string, principal struct<id:string, type:string, displayName:string, "
        "userDetails:struct<userPrincipalName:string>, groupDetails:struct<groupType:string, email:string>, "
        "servicePrincipalDetails:struct<aadAppId:string>>, scope string, scopeId string, ord long",
    )
    items = spark.createDataFrame(
        [("i1", "Load", "Notebook", None, None, "w1", 1), ("i2", "Load", "Notebook", "Größe", "f", "w1", 2),
         ("e1", "Load", "SQLEndpoint", None, None, "w1", 3)],
        ITEMS,
    )
    doc = json.loads(exports.tenant_config_documents(ws, roles, items).collect()[0].document)
    assert doc["capacity_region"] == "" and doc["workspace_description"] is None
    assert [r["user_uuid"] for r in doc["workspace_roles"]] == ["g1", "u1", "x1"]
    assert set(doc["workspace_roles"][0]) == {"user_uuid", "user_type", "role", "display_name", "group_type", "email"}
    assert doc["workspace_roles"][0]["email"] == ""
    assert doc["workspace_roles"][1]["user_principal_name"] == "u@x"
    assert doc["workspace_roles"][2]["user_type"] is None
    assert doc["items"] == {"Notebook": {"Load": {"id": "i2", "description": "Größe", "folder_id": "f"}}}
