"""Wide listing tables: types found in the records, clashing names, and every value back."""

import json
from tenantkit.sources import listing_tables


def test_types_names_and_values(spark, tmp_path):
    # Records made up for this test, with fields that no service declares.
    records = [
        ("k", "k:1", 0, {"id": "a\n\"ü", "n": 1, "big": 2**63, "x": 1, "flag": True, "mix": "1", "tags": ["t"], "in": {"ner": 5, "none": {}}}),
        ("k", "k:1", 1, {"ID": "upper", "n": -(2**63), "big": 3, "x": 0.5, "flag": None, "mix": 1, "ord": 7, "gone": None}),
        ("k", "k:2", 0, {"a.b`c": "dots", "": "blank", "id_2": "taken", "mix": [1]}),
        ("other/kind", "o:1", 0, {}),
    ]
    rows = [(k, lid, n, json.dumps(r), lid != "k:2") for k, lid, n, r in records] + [("k", "k:3", None, None, False), ("k", "k:2", 1, "5", False)]
    df = spark.createDataFrame(rows, "kind string, listing_id string, ord long, record string, complete boolean")
    paths = listing_tables.publish_listing_tables(df, str(tmp_path / "out"))
    assert set(paths) == {"k", "other/kind"}
    table = spark.read.parquet(paths["k"])
    types = {c.metadata["field"]: c.dataType.simpleString() for c in table.schema if c.metadata}
    assert types == {
        "id": "string", "ID": "string", "n": "bigint", "big": "double", "x": "double", "flag": "boolean", "mix": "string", "tags": "string",
        "in_ner": "bigint", "ord": "bigint", "gone": "string", "a.b`c": "string", "": "string", "id_2": "string",
    }
    assert len({c.lower() for c in table.columns}) == len(table.columns)
    assert table.where("not complete").count() == 2
    got = {(r.listing_id, r.ord): json.loads(r.row) for r in listing_tables.table_rows(table).collect()}
    empty = dict.fromkeys(types)
    assert got == {
        ("k:1", 0): empty | {"id": "a\n\"ü", "n": 1, "big": 2.0**63, "x": 1.0, "flag": True, "mix": '"1"', "tags": '["t"]', "in_ner": 5},
        ("k:1", 1): empty | {"ID": "upper", "n": -(2**63), "big": 3.0, "x": 0.5, "mix": "1", "ord": 7},
        ("k:2", 0): empty | {"a.b`c": "dots", "": "blank", "id_2": "taken", "mix": "[1]"},
        ("k:2", 1): empty,
    }
    assert [r.row for r in listing_tables.table_rows(spark.read.parquet(paths["other/kind"])).collect()] == ["{}"]
