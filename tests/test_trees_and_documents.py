"""Repository trees and JSON documents come back from storage as they were written."""

import json
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantkit.functions.json_layout import layout_json
from tenantkit.plans import repository
from tenantkit.sources import file_tree, json_documents, tables

FILES = "branch string, item_path string, path string, content binary"


def test_repository_tree_round_trip(spark, odd):
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    found = {(r.branch, r.location): r for r in repository.read_definition_tree(spark, odd, root).collect()}
    files = tables.repo_files(spark, odd).collect()
    assert len(found) == len(files)
    for row in files:
        back = found[row.branch, f"{row.item_path}/{row.path}"]
        assert back.status == "refused" if ".." in row.path else bytes(back.content) == bytes(row.content)


TEXTS = [
    ('{"b": 1, "a": [ ], "c": { } , "d": null}', '{"b":1,"a":[],"c":{},"d":null}'),
    ("﻿{ 'it\\'s': 'say \"x\"', bare$1: true, null: -1.50e+3 } // end", '{"it\'s":"say \\"x\\"","bare$1":true,"null":-1.50e+3}'),
    ('[1e400, 12345678901234567890123456789012345678901234567890, /* no: [ */ "a/*b*/"]', '[1e400,12345678901234567890123456789012345678901234567890,"a/*b*/"]'),
    (r'["é😀\ud800", "\/\n\u0001"]', '["é😀\\ud800","/\\n\\u0001"]'),
    (' "text" ', '"text"'),
]


@pytest.mark.parametrize("text, line", TEXTS)
def test_layout_on_one_line(text, line):
    assert layout_json(text) == line
    assert layout_json(layout_json(text, 2)) == line


def test_layout_of_random_documents():
    draw = random.Random(2)

    def value(depth):
        kind = draw.randrange(7 if depth else 5)
        if kind == 5:
            return [value(depth - 1) for _ in range(draw.randrange(4))]
        if kind == 6:
            return {draw.choice(["a", "b c", "é\n", '"', "1"]): value(depth - 1) for _ in range(draw.randrange(4))}
        return draw.choice([None, True, -0.5, 10**30, " { a : [1, 2] } // \\ '  "])

    for _ in range(300):
        doc = value(4)
        texts = [json.dumps(doc), json.dumps(doc, indent=3, ensure_ascii=False), json.dumps(doc, separators=(",", ":"))]
        assert {layout_json(t) for t in texts} == {json.dumps(doc, separators=(",", ":"), ensure_ascii=False)}
        assert {layout_json(t, 2) for t in texts} == {json.dumps(doc, indent=2, ensure_ascii=False)}


@pytest.mark.parametrize("indent", [None, 2])
def test_documents_are_written_in_one_layout(spark, odd, indent):
    root = tempfile.mkdtemp(prefix="documents-", dir="/tmp")
    found = {r[:3]: r.text for r in repository.write_json_documents(spark, odd, root, indent).collect()}
    documents = json_documents.read_json_documents(tables.repo_files(spark, odd)).where("ok").collect()
    assert found.keys() == {r[:3] for r in documents} and found
    for row in documents:
        text = found[row[:3]]
        assert json.loads(text) == json.loads(row.document)
        assert text == json.dumps(json.loads(text), indent=indent, ensure_ascii=False, separators=None if indent else (",", ":")) or re.search(r"[0-9][eE.]", text)


def test_many_small_files_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(file_tree, "FILES_PER_TASK", 5)
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    files = spark.range(60).selectExpr("concat('d', id % 20, '/f', id) AS location", "concat('f', id) AS path", "encode(string(id), 'UTF-8') AS content")
    assert file_tree.write_located_files(files, root).isEmpty()
    found = file_tree.read_located_files(file_tree.list_files(spark, root), root)
    assert found.rdd.getNumPartitions() == 13
    assert {(r.location, bytes(r.content)) for r in found.collect()} == {(f"d{n % 20}/f{n}", str(n).encode()) for n in range(60)}


def test_documents_are_laid_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def lay_out(n):
        seen.add(1)
        return f"[{n}]"

    documents = spark.range(30).select(
        F.lit("main").alias("branch"), F.lit("A.Report").alias("item_path"), F.concat("id", F.lit(".json")).alias("path"),
        F.lit(True).alias("ok"), F.udf(lay_out, "string")("id").alias("document"),
    )
    root = tempfile.mkdtemp(prefix="documents-", dir="/tmp")
    assert {r.text for r in json_documents.write_json_documents(documents, root).collect()} == {f"[{n}]" for n in range(30)}
    assert seen.value == 30
