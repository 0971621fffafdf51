"""Templating rules on small hand-written definition files, and the mask/fill round trip."""

import json

from pyspark.sql import functions as F

from tenantkit.operators import dataflows, models, notebooks, parameters, pipelines

SCHEMA = "branch string, item_path string, path string, content binary"


def files(spark, rows):
    return spark.createDataFrame(
        [(b, i, p, c.encode("utf-8") if isinstance(c, str) else c) for b, i, p, c in rows], SCHEMA
    )


TMDL = (
    'expression Region = "west" meta [IsParameterQuery=true]\n'
    "expression Since = #date(2024, 1, 1) meta [IsParameterQuery=true]\n"
    'expression Done = "#{Done}#"\n'
    'expression Db = let s = Sql.Database("host1", "db1") in s\n'
)

NOTEBOOK = (
    "# PARAMETERS CELL ********************\n\n"
    "limit = 25\n"
    "zone = 'eu'\n"
    'table = "sales"\n'
    'out = f"{table}_v2"\n'
    "dry = False\n\n"
    "# METADATA ********************\n"
    "x = 10\n"
)

PIPELINE = json.dumps(
    {
        "properties": {
            "activities": [
                {"name": "Wait", "typeProperties": {"waitTimeInSeconds": 3}},
                {
                    "name": "Loop",
                    "typeProperties": {
                        "activities": [
                            {
                                "name": "Copy",
                                "typeProperties": {
                                    "source": {
                                        "datasetSettings": {
                                            "typeProperties": {"database": "db1"},
                                            "externalReferences": {"connection": "c1"},
                                        }
                                    },
                                    "sink": {
                                        "datasetSettings": {
                                            "linkedService": {
                                                "name": "lake",
                                                "properties": {"typeProperties": {"workspaceId": "w1", "artifactId": 'a"1'}},
                                            }
                                        }
                                    },
                                },
                            }
                        ]
                    },
                },
            ]
        }
    },
    indent=2,
)

MASHUP = (
    "section Section1;\n"
    "shared Orders = let\n  Source = Sql.Database(\"s\", \"d\")\nin\n  Source;\n"
    "shared Orders_DataDestination = let\n"
    '  A = Source{[workspaceId = "aa-11"]}[Data],\n'
    '  B = A{[lakehouseId = "bb-22"]}[Data]\n'
    "in\n  B;\n"
    "shared Empty_DataDestination = let\n  A = 1\nin\n  A;\n"
)


def repo(spark):
    return files(
        spark,
        [
            ("main", "p/M.SemanticModel", "definition/expressions.tmdl", TMDL),
            ("main", "p/Load.Notebook", "notebook-content.py", NOTEBOOK),
            ("main", "p/Pipe.DataPipeline", "pipeline-content.json", PIPELINE),
            ("main", "p/Flow.Dataflow", "mashup.pq", MASHUP),
            ("main", "p/Flow.Dataflow", "other.txt", "workspaceId = \"aa-11\""),
            ("main", "p/Bin.Notebook", "notebook-content.py", b"\xff\xfe# PARAMETERS CELL **\nx = 1\n"),
        ],
    )


def test_model_parameters(spark):
    rows = models.extract_model_parameters(repo(spark)).orderBy("position").collect()
    assert [(r.name, r.value) for r in rows] == [
        ("Region", "west"),
        ("Since", "#date(2024, 1, 1)"),
        ("ServerEndpoint", "host1"),
        ("DatabaseId", "db1"),
    ]
    masked = models.mask_model_parameters(repo(spark)).collect()[0]
    assert masked.changed
    assert 'expression Region = "#{Region}#"' in masked.content
    assert 'Sql.Database("#{ServerEndpoint}#", "#{DatabaseId}#")' in masked.content
    assert "expression Since = #{Since}#" in masked.content


def test_model_round_trip(spark):
    r = repo(spark)
    masked = models.mask_model_parameters(r)
    filled = models.fill_model_parameters(masked, models.extract_model_parameters(r)).collect()[0]
    assert filled.content == TMDL


def test_notebook_parameters(spark):
    rows = notebooks.extract_notebook_parameters(repo(spark)).orderBy("position").collect()
    assert [(r.name, r.value, r.parameter_type) for r in rows] == [
        ("table", "sales", "string"),
        ("zone", "eu", "string"),
        ("limit", "25", "numeric"),
        ("dry", "False", "boolean"),
    ]
    masked = notebooks.mask_notebook_parameters(repo(spark)).where("item_path = 'p/Load.Notebook'").collect()[0]
    assert 'limit = "#{Load_limit}#"' in masked.content
    assert 'zone = "#{Load_zone}#"' in masked.content
    # x = 10 lies outside the parameters cell but masking covers the whole file only for extracted names.
    assert "x = 10" in masked.content


def test_notebook_round_trip_normalises_quotes(spark):
    r = repo(spark)
    masked = notebooks.mask_notebook_parameters(r)
    filled = notebooks.fill_notebook_parameters(masked, notebooks.extract_notebook_parameters(r))
    text = filled.where("item_path = 'p/Load.Notebook'").collect()[0].content
    assert text == NOTEBOOK.replace("zone = 'eu'", 'zone = "eu"')


def test_notebook_bare_value_boundaries(spark):
    text = "# PARAMETERS CELL ***\nn = 1\nm = 10\n# CELL ***\nk = n = 1.5\n"
    r = files(spark, [("main", "p/B.Notebook", "notebook-content.py", text)])
    out = notebooks.mask_notebook_parameters(r).collect()[0].content
    assert 'n = "#{B_n}#"' in out
    assert 'm = "#{B_m}#"' in out
    assert "n = 1.5" in out


def test_pipeline_variables(spark):
    rows = pipelines.extract_activity_variables(repo(spark)).collect()
    assert [tuple(r)[2:] for r in rows] == [(1, "Loop", 0, "Copy", "db1", "c1", "lake", "w1", 'a"1')]
    masked = pipelines.mask_activity_variables(repo(spark)).collect()[0]
    doc = json.loads(masked.content)
    sub = doc["properties"]["activities"][1]["typeProperties"]["activities"][0]
    assert sub["typeProperties"]["source"]["datasetSettings"]["typeProperties"]["database"] == "#{Loop_Copy_source_database}#"
    assert sub["typeProperties"]["sink"]["datasetSettings"]["linkedService"]["name"] == "lake"
    filled = pipelines.fill_activity_variables(
        pipelines.mask_activity_variables(repo(spark)), pipelines.extract_activity_variables(repo(spark))
    ).collect()[0]
    assert json.loads(filled.content) == json.loads(PIPELINE)


def test_dataflow_variables(spark):
    rows = dataflows.extract_dataflow_variables(repo(spark)).collect()
    assert [(r.position, r.dataflow, r.query_name, r.workspaceId, r.lakehouseId, r.destination_type) for r in rows] == [
        (1, "Flow", "Orders", "aa-11", "bb-22", "Lakehouse")
    ]
    masked = dataflows.mask_dataflow_variables(repo(spark)).collect()[0]
    assert 'lakehouseId = "#{Flow_Orders_lakehouseId}#"' in masked.content
    filled = dataflows.fill_dataflow_variables(
        dataflows.mask_dataflow_variables(repo(spark)), dataflows.extract_dataflow_variables(repo(spark))
    ).collect()[0]
    assert filled.content == MASHUP


def test_repository_mask_is_idempotent_and_fill_restores(spark):
    r = repo(spark)
    # The templated tree is stored before it is masked again, as a second run would read it.
    masked = parameters.mask_repository_parameters(r).checkpoint()
    again = parameters.mask_repository_parameters(masked.select("branch", "item_path", "path", "content"))
    assert again.where("changed").count() == 0
    changed = {(row.item_path, row.path) for row in masked.where("changed").collect()}
    assert ("p/Flow.Dataflow", "other.txt") not in changed
    assert ("p/Bin.Notebook", "notebook-content.py") not in changed
    filled = parameters.fill_repository_parameters(masked.select("branch", "item_path", "path", "content"), parameters.parameter_inventory(r))
    by_key = {(x.item_path, x.path): x.content for x in filled.collect()}
    assert by_key[("p/M.SemanticModel", "definition/expressions.tmdl")] == TMDL.encode()
    assert by_key[("p/Flow.Dataflow", "mashup.pq")] == MASHUP.encode()
    assert by_key[("p/Pipe.DataPipeline", "pipeline-content.json")] == PIPELINE.encode()


def test_masking_changes_only_the_values_of_a_pipeline():
    # Made up for the test: odd layout, an escaped letter, a setting that is already a placeholder.
    text = (
        '{ "note":"\\u00eb",\n"properties":{"activities":[{"name":"A","typeProperties":{"activities":[ {"name":"B","typeProperties":'
        '{"source":{"datasetSettings":{"typeProperties":{"database" : "%s"}}}}}, 7]}}, null]}}'
    )
    masked = text % "#{A_B_source_database}#"
    assert pipelines._mask_document(text % "db") == masked
    assert pipelines._mask_document(masked) == masked
    assert pipelines._mask_document("[1, {}]") == "[1, {}]"
    assert pipelines._mask_document("7") == "7"


def test_release_fills_templates_with_the_values_of_the_branch_environment(spark):
    # Templates and values made up for the test.
    template = 'expression Host = "#{Host}#" meta []\nexpression Base = "#{Base}#" meta []\n'
    item, path = "p/M.SemanticModel", "definition/expressions.tmdl"
    rows = [(b, item, path, bytearray(template.encode())) for b in ("main", "dev", "feature/x")] + [
        ("main", item, "notes.txt", bytearray(b"#{Host}#")),
        ("main", "p/N.Notebook", "notebook-content.py", bytearray(b'n = "#{N_n}#"\ns = "#{N_s}#"\n')),
    ]
    files = spark.createDataFrame(rows, "branch string, item_path string, path string, content binary")
    values = spark.createDataFrame(
        [
            (1, "PRD", item, "model", "Host", "old", None),
            (2, "PRD", item, "model", "Host", "#{Base}# $1", None),
            (3, "PRD", item, "model", "Base", "b", None),
            (4, "DEV", item, "model", "Host", "dev", None),
            (5, "DEV", item, "model", "Base", "lost", None),
            (6, "DEV", item, "model", "Base", None, None),
            (7, "PRD", "p/N.Notebook", "notebook", "n", "5", "numeric"),
            (8, "PRD", "p/N.Notebook", "notebook", "s", "text", None),
        ],
        "ord long, environment string, item_path string, kind string, name string, value string, parameter_type string",
    )
    released = parameters.release_repository(files, values)
    found = {(r.branch, r.path): (r.environment, bytes(r.content).decode(), r.changed, r.unfilled) for r in released.collect()}
    assert found == {
        ("main", path): ("PRD", 'expression Host = "#{Base}# $1" meta []\nexpression Base = "b" meta []\n', True, 1),
        ("dev", path): ("DEV", 'expression Host = "dev" meta []\nexpression Base = "#{Base}#" meta []\n', True, 1),
        ("feature/x", path): (None, template, False, 2),
        ("main", "notes.txt"): ("PRD", "#{Host}#", False, 0),
        ("main", "notebook-content.py"): ("PRD", 'n = 5\ns = "text"\n', True, 0),
    }
    left = {(r.branch, r.placeholder) for r in parameters.unfilled_placeholders(released).collect()}
    assert left == {("main", "#{Base}#"), ("dev", "#{Base}#"), ("feature/x", "#{Host}#"), ("feature/x", "#{Base}#")}


def test_parameter_inventory_kinds(spark):
    inv = parameters.parameter_inventory(repo(spark))
    kinds = {r.kind: r.c for r in inv.groupBy("kind").agg(F.count("*").alias("c")).collect()}
    assert kinds == {"model": 4, "notebook": 4, "activity": 4, "dataflow": 2}
    names = {r.name for r in inv.where("kind = 'dataflow'").collect()}
    assert names == {"Orders_workspaceId", "Orders_lakehouseId"}


def test_notebook_round_trip_on_random_cells(spark):
    import random

    rng = random.Random(23)
    rows, expected = [], {}
    for i in range(40):
        names = rng.sample(["alpha", "beta", "gamma", "delta_1", "eps", "zeta"], rng.randrange(1, 5))
        lines, normal = [], []
        for n in names:
            kind = rng.choice(["dq", "sq", "fdq", "num", "bool"])
            if kind == "num":
                v = rng.choice(["0", "7", "3.25", "10"])
                line = norm = f"{n} = {v}"
            elif kind == "bool":
                line = norm = f"{n} = {rng.choice(['True', 'False'])}"
            else:
                v = rng.choice(["x", "a b", "", "p-1", "ü"])
                line = {"dq": f'{n} = "{v}"', "sq": f"{n} = '{v}'", "fdq": f'{n} = f"{v}"'}[kind]
                norm = f'{n} = "{v}"'
            lines.append(line)
            normal.append(norm)
        text = "# PARAMETERS CELL ********************\n\n" + "\n".join(lines) + "\n\n# CELL ********************\nprint(1)\n"
        path = f"p/N{i}.Notebook"
        rows.append(("main", path, "notebook-content.py", text))
        expected[path] = "# PARAMETERS CELL ********************\n\n" + "\n".join(normal) + "\n\n# CELL ********************\nprint(1)\n"
    r = files(spark, rows)
    masked = notebooks.mask_notebook_parameters(r)
    assert masked.where("not changed").count() == 0
    filled = notebooks.fill_notebook_parameters(masked, notebooks.extract_notebook_parameters(r))
    got = {x.item_path: x.content for x in filled.collect()}
    assert got == expected
