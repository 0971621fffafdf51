"""Hand-worked cases for item discovery and queries over model tables; all rows are made up for the test."""

import json

from tenantkit.operators import metadata


def test_model_query_rows_and_json(spark):
    sales = spark.createDataFrame([(1, "north"), (2, None), (3, "south")], "id int, region string")
    query = "SELECT id, region FROM sales WHERE id < :below ORDER BY id"

    def ask(**options):
        return [tuple(r) for r in metadata.run_model_query(spark, {"sales": sales}, query, args={"below": 3}, **options).collect()]

    assert ask() == [(1, "north"), (2, None)]
    assert ask(as_json=True) == [('{"id":1,"region":"north"}',), ('{"id":2,"region":null}',)]
    assert ask(as_json=True, include_nulls=False) == [('{"id":1,"region":"north"}',), ('{"id":2}',)]
