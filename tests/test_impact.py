"""Impact of failures: the search against a plain one on random graphs, and one case for each kind of link."""

import base64
import json
import random
from collections import deque

from tenantkit.operators import impact

from .test_more_jobs import ITEMS, WS

PARTS = "id string, parts array<struct<path:string,payload:string,payloadType:string>>"


def plain_search(sources, edges):
    """Hops and smallest source of every node, from one breadth-first search for each source."""
    best = {}
    for source in sources:
        queue, seen = deque([(source, 0)]), {source}
        while queue:
            node, hops = queue.popleft()
            best[node] = min(best.get(node, (hops, source)), (hops, source))
            for a, b in edges:
                if a == node and b not in seen:
                    seen.add(b)
                    queue.append((b, hops + 1))
    return best


def test_nearest_sources_on_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(impact, "MERGE_EVERY", 2)
    for seed, nodes, count in ((1, 12, 14), (2, 25, 30), (3, 9, 40)):
        rng = random.Random(seed)
        edges = {(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(count)}
        edges |= {(f"n{i}", f"n{i + 1}") for i in range(4)} | {("n4", "n0")}
        sources = {"n0", f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}"}
        reached = impact.nearest_sources(
            spark.createDataFrame([(s,) for s in sources], "item_id string"),
            spark.createDataFrame(sorted(edges), "item_id string, port string"),
            spark.createDataFrame([(f"n{i}", f"n{i}") for i in range(nodes + 5)], "port string, item_id string"),
        ).collect()
        assert len(reached) == len({r.item_id for r in reached})
        assert {r.item_id: (r.hops, r.source_id) for r in reached} == plain_search(sources, edges)


def stored(path, text):
    return [(path, base64.b64encode(text.encode()).decode(), "InlineBase64")]


def test_failure_impact_follows_every_kind_of_link(spark):
    ids = {k: f"{n:08x}-0000-4000-8000-000000000000" for n, k in enumerate("pipe flow lake copy model report house other".split(), 1)}
    sink = {"datasetSettings": {"linkedService": {"properties": {"typeProperties": {"artifactId": ids["lake"]}}}}}
    pipeline = {"properties": {"activities": [{"typeProperties": {"activities": [{"typeProperties": {"sink": sink}}]}}]}}
    mashup = f'shared A_DataDestination = let x = [warehouseId = "{ids["house"]}"] in x;'
    report = {"datasetReference": {"byConnection": {"connectionString": f"semanticmodelid={ids['model']}"}}}
    definitions = spark.createDataFrame(
        [
            (ids["pipe"], stored("pipeline-content.json", json.dumps(pipeline))),
            (ids["flow"], stored("mashup.pq", mashup)),
            (ids["report"], stored("definition.pbir", json.dumps(report))),
            (ids["other"], None),
        ],
        PARTS,
    )
    kinds = [("pipe", "DataPipeline", "P"), ("flow", "Dataflow", "F"), ("lake", "Lakehouse", "L"), ("copy", "Lakehouse", "Sales"),
             ("model", "SemanticModel", "Sales"), ("report", "Report", "R"), ("house", "Warehouse", "sales"), ("other", "Report", None)]
    items = spark.createDataFrame([(ids[k], name, kind, None, None, "w", n) for n, (k, kind, name) in enumerate(kinds)] * 2, ITEMS)
    runs = spark.createDataFrame(
        [
            ("1", ids["pipe"], 5, "Failed"), ("2", ids["pipe"], 4, "Completed"), ("3", ids["pipe"], None, "Completed"),
            ("1", ids["flow"], 7, "Failed"), ("2", ids["flow"], 7, "Completed"),
            ("1", ids["other"], 1, "Failed"), ("2", ids["other"], 2, "failed"), ("9", "gone", 1, "Failed"),
        ],
        "id string, itemId string, seconds long, status string",
    ).selectExpr("id", "itemId", "timestamp_seconds(seconds) as startTime", "status")
    target = "target struct<type:string, oneLake:struct<itemId:string>>"
    shortcuts = spark.createDataFrame([(("OneLake", (ids["lake"],)), ids["copy"]), (("OneLake", (ids["copy"],)), ids["lake"])], f"{target}, lakehouseId string")
    workspaces = spark.createDataFrame([("w", "W", None, None, None, None, 1)], WS)
    rows = impact.failure_impact(runs, items, definitions, shortcuts, workspaces).collect()
    names = {v: k for k, v in ids.items()}
    assert sorted((r.hops, names[r.item_id], names[r.source_id]) for r in rows) == [
        (0, "flow", "flow"), (0, "pipe", "pipe"), (1, "house", "flow"), (1, "lake", "pipe"), (2, "copy", "pipe"), (3, "model", "pipe"), (4, "report", "pipe"),
    ]


def test_a_step_does_not_shuffle_the_links(spark, monkeypatch):
    plans, stage = [], impact.stage

    def spy(df, label):
        if label == "ports":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, label)

    monkeypatch.setattr(impact, "stage", spy)
    links = spark.range(5).selectExpr("concat('n', id) AS item_id", "concat('n', id + 1) AS port")
    readers = spark.range(1000).selectExpr("concat('n', id) AS port", "concat('n', id) AS item_id")
    reached = impact.nearest_sources(spark.createDataFrame([("n0",)], "item_id string"), links, readers)
    assert sorted((r.hops, r.item_id) for r in reached.collect()) == [(n, f"n{n}") for n in range(6)]
    assert len(plans) == 6
    assert all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
