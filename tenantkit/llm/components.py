"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.llm.staging import stage


def _follow(parents: DataFrame) -> DataFrame:
    """``parents`` (node, root) with each root replaced by the end of its chain."""
    while True:
        above = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stage(parents.join(above, "root", "left").select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "parents")
        parents = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` (a long, b long); the root is the smallest node reachable.

    Each round points every node at its smallest neighbour, if that is smaller
    than itself, and then joins the groups so found. Rounds are few, since each
    removes all nodes but those smaller than all their neighbours. Tables are
    written between rounds, so a node with any number of edges is split among
    tasks by adaptive execution.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs = stage(pairs, "edges")
    known = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not pairs.isEmpty():
        roots = _follow(stage(pairs.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node"), "parents"))
        high = roots.select(F.col("node").alias("high"), F.col("root").alias("high_root"))
        low = roots.select(F.col("node").alias("low"), F.col("root").alias("low_root"))
        joined = pairs.join(high, "high").join(low, "low", "left").select("high_root", F.coalesce("low_root", "low").alias("low_root"))
        pairs = stage(
            joined.where("high_root <> low_root")
            .select(F.greatest("high_root", "low_root").alias("high"), F.least("high_root", "low_root").alias("low"))
            .distinct(),
            "edges",
        )
        step = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        known = stage(known.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "components")
    return known
