"""What may hold stale data because an item upstream failed.

Items pass data on through ports. Most ports are the id of the one item that
reads there. Models of a lakehouse or warehouse are matched by name, so that
all items of one name in a workspace share a port: however many there are, the
search follows one row for the port instead of one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.operators import dataflows, lineage, pipelines, reports
from tenantkit.sources.staging import stage

MERGE_EVERY = 20  # steps of the search after which its results become one table again


def failed_items(run_history: DataFrame) -> DataFrame:
    """Ids of the items whose latest run failed; a run without a start time counts as the oldest."""
    order = F.struct(F.col("startTime").isNull(), -F.unix_micros("startTime"), "id")
    latest = run_history.groupBy("itemId").agg(F.min_by("status", order).alias("status"))
    return latest.where("status = 'Failed'").select(F.col("itemId").alias("item_id"))


def _name_port():
    """Workspace and display name as one text; null, and so no port, if either is missing."""
    return F.concat("workspaceId", F.lit("\n"), "displayName")


def data_links(artifacts: DataFrame, item_definitions: DataFrame, shortcuts: DataFrame, workspaces: DataFrame) -> DataFrame:
    """(item_id, port) for everything that an item hands its data to, each pair once."""
    sinks = pipelines.extract_activity_variables(
        lineage.stored_files(item_definitions, artifacts, "DataPipeline", pipelines.PIPELINE_PATH)
    ).select(F.col("branch").alias("item_id"), F.col("sink_artifact_id").alias("port"))
    destinations = dataflows.extract_dataflow_variables(
        lineage.stored_files(item_definitions, artifacts, "Dataflow", dataflows.MASHUP_PATH)
    ).select(F.col("branch").alias("item_id"), F.explode(F.array("lakehouseId", "warehouseId", "semanticModelId")).alias("port"))
    shared = shortcuts.where("target.type = 'OneLake'").select(
        F.col("target.oneLake.itemId").alias("item_id"), F.col("lakehouseId").alias("port")
    )
    stores = artifacts.where("type in ('Lakehouse', 'Warehouse')").select(F.col("id").alias("item_id"), _name_port().alias("port"))
    bindings = lineage.stored_report_bindings(item_definitions, artifacts)
    shown = reports.report_model_lineage(bindings, workspaces, artifacts).select(
        F.col("resolved_model_id").alias("item_id"), F.col("report_key").alias("port")
    )
    links = sinks.union(destinations).union(shared).union(stores).union(shown)
    return links.where("item_id is not null and port is not null").distinct()


def nearest_sources(sources: DataFrame, links: DataFrame, readers: DataFrame) -> DataFrame:
    """Every item reached from ``sources``, with the fewest links to one and the smallest source that near.

    ``sources`` has ``item_id``; ``links`` (item_id, port) lead to ``readers``
    (port, item_id). All sources are searched at once, one step of links at a
    time, and a step follows only the items that the last one found. An item's
    nearest sources are those of the items one step before it, so their
    smallest id is enough. Cycles end the search by themselves.

    Links that lead to no reader are dropped first. What a step finds is written
    to storage, so Spark knows how small it is and sends it to the links instead
    of shuffling them again.
    """
    readers = stage(readers.join(links, "port", "left_semi").distinct(), "readers")
    links = stage(links.join(readers, "port", "left_semi"), "links")
    found = stage(sources.distinct().select("item_id", F.lit(0).alias("hops"), F.col("item_id").alias("source_id")), "found")
    reached, hops = found, 0
    while not found.isEmpty():
        hops += 1
        ports = stage(found.join(links, "item_id").groupBy("port").agg(F.min("source_id").alias("source_id")), "ports")
        items = ports.join(readers, "port").groupBy("item_id").agg(F.min("source_id").alias("source_id"))
        fresh = items.join(reached.select("item_id"), "item_id", "left_anti")
        found = stage(fresh.select("item_id", F.lit(hops).alias("hops"), "source_id"), "found")
        reached = reached.union(found)
        if hops % MERGE_EVERY == 0:
            reached = stage(reached, "reached")
    return reached


def failure_impact(
    run_history: DataFrame, artifacts: DataFrame, item_definitions: DataFrame, shortcuts: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Items that failed in their latest run (hops 0) and all items that get data from them, directly or not.

    Data flows from pipelines and dataflows to their destinations, from items to
    the lakehouses with shortcuts to them, from lakehouses and warehouses to the
    models of their name in the workspace, and from models to their reports.
    """
    items = artifacts.select(F.col("id").alias("item_id"), "workspaceId", "type", "displayName")
    models = items.where("type = 'SemanticModel'").select(_name_port().alias("port"), "item_id").where("port is not null")
    readers = items.select(F.col("item_id").alias("port"), "item_id").union(models)
    failed = items.join(stage(failed_items(run_history), "failed"), "item_id", "left_semi").select("item_id")
    links = stage(data_links(artifacts, item_definitions, shortcuts, workspaces), "data-links")
    reached = stage(nearest_sources(failed, links, readers), "reached")
    # The catalog may list an item several times, always alike.
    return reached.join(items, "item_id").dropDuplicates(["item_id"]).select("item_id", "workspaceId", "type", "displayName", "hops", "source_id")
