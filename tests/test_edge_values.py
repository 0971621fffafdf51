"""Inputs at the edge of what the file formats and parameters allow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tenantkit.operators import metadata, models
from tenantkit.sources import listings
from tenantkit.sources.json_documents import parse_lenient

SAMPLES = [
    ('{"a": 1}', True),
    ("[1, 2]", True),
    ("3", True),
    ("{'a': 1} // the end", True),
    ('{"a": 1} trailing', False),
    ('{"a": 1}{"b": 2}', False),
    ('{"a": 1}, {"b": 2}', False),
    ('{"a": 1', False),
    ('{"a": 1,}', False),
    ("", False),
]


@pytest.mark.parametrize("text, readable", SAMPLES)
def test_json_text_is_one_whole_document(spark, text, readable):
    row = spark.createDataFrame([(text,)], "t string").select(parse_lenient(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok is readable


FILES = "branch string, item_path string, path string, content binary"
BINDING = '{"datasetReference": {"byConnection": {"connectionString": "host/W;initial catalog=M"}}}'
ACTIVITY = '{"properties": {"activities": [{"name": "a", "typeProperties": {"activities": [{"name": "b", "typeProperties": {}}]}}]}}'


@pytest.mark.parametrize("value, complete", [("[]", True), ('"[1, 2]"', False), ("null", False), ("{}", False)])
def test_page_value_must_be_an_array(spark, value, complete):
    page = spark.createDataFrame(
        [("l", "gateways", 0, True, '{"value": [7], "continuationToken": "t"}'), ("l", "gateways", 1, True, f'{{"value": {value}}}')],
        "listing_id string, kind string, page_no int, ok boolean, body string",
    )
    assert [(r.record, r.complete) for r in listings.ingest_catalog_listings(page).collect()] == [("7", complete)]


def test_call_expression_with_blanks(spark):
    files = spark.createDataFrame([("main", "p/M.SemanticModel", "definition/expressions.tmdl", b"expression Day = #date (2020, 1, 1) meta")], FILES)
    assert [(r["name"], r["value"]) for r in models.extract_model_parameters(files).collect()] == [("Day", "#date (2020, 1, 1)")]
    assert models.mask_model_parameters(files).first().content == "expression Day = #{Day}# meta"


def test_database_call_with_blanks(spark):
    text = 'expression E = let x = Sql.Database ( "host" , "base" ) in x'
    files = spark.createDataFrame(
        [("main", "p/M.SemanticModel", "definition/expressions.tmdl", text.encode())],
        "branch string, item_path string, path string, content binary",
    )
    found = {r["name"]: r["value"] for r in models.extract_model_parameters(files).collect()}
    assert found == {"ServerEndpoint": "host", "DatabaseId": "base"}


def test_no_selected_objects_means_the_whole_model(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/model_metadata.parquet")
    ids = rows.select("model_id").distinct()
    nothing = spark.createDataFrame([], "o_table string, o_partition string")
    refreshed = metadata.refresh_partitions(rows, ids, dt.datetime(2027, 1, 1), nothing)
    assert refreshed.where("not refreshed").isEmpty() and not refreshed.isEmpty()
