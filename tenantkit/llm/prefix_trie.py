"""The trie of conversation prefixes, with totals over the subtree of every node.

Conversations that begin with the same turns share the nodes of these turns, so
text that a model would read again and again is stored, or cached, once. A node
is known by its depth and the sum of the hashes of its turns and their places.

Totals over subtrees come from a centroid decomposition of the tree. Each part
of it is cut at the node where the parts that are left weigh at most half as
much; the total below the cut is added to the nodes between the cut and the top
of the part. So a long chain of turns takes as few rounds as a wide tree. Rounds
over the whole cluster go on until all parts are small enough for a task, which
then cuts them further in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.functions.numbering import number_rows
from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.mixing import word_count
from tenantkit.llm.staging import stage

ship_by_value(__name__)

PART_WEIGHT = 1 << 16  # the turns of all conversations through a part that one task finishes
BLOCK_TURNS = 1 << 16  # turns of one conversation that are added up in one task
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()
_PART = ["part_depth", "part_prefix"]


def _turn_hash(place: Column) -> Column:
    """96 bits for a turn at a place: sums over a billion turns still fit a decimal number."""
    high = F.xxhash64(place, "h1", "h2").cast("decimal(20)") * F.lit(Decimal(1 << 32))
    return (high + F.pmod(F.xxhash64(place, "h2", "h1"), F.lit(1 << 32)).cast("decimal(10)")).cast("decimal(32)")


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv, depth, length, words, above and prefix (the sums of hashes before and with this turn) of every turn.

    No conversation is sorted or added up in one task, however long it is.
    """
    rows = turns.select(
        "conv",
        "turn",
        F.xxhash64("role", "text").alias("h1"),
        F.xxhash64(F.lit(1), "role", "text").alias("h2"),
        word_count(F.col("text")).cast("long").alias("words"),
    )
    numbered = number_rows(rows, ["conv", F.col("turn").asc_nulls_first(), "h1", "h2"], "n")
    lengths = numbered.groupBy("conv").agg(F.min("n").alias("first"), F.count("*").alias("length"))
    placed = numbered.join(lengths, "conv").withColumn("depth", F.col("n") - F.col("first") + 1)
    hashed = placed.withColumn("hash", _turn_hash(F.col("depth"))).withColumn("block", F.floor((F.col("depth") - 1) / BLOCK_TURNS))
    within = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.where(F.col("length") > BLOCK_TURNS).groupBy("conv", "block").agg(F.sum("hash").alias("total"))
    offsets = blocks.select("conv", "block", F.sum("total").over(before).alias("offset"))
    summed = hashed.withColumn("local", F.sum("hash").over(within)).join(offsets, ["conv", "block"], "left")
    prefix = (F.col("local") + F.coalesce("offset", F.lit(0))).cast("decimal(38)")
    return summed.select("conv", "depth", "length", "words", (prefix - F.col("hash")).cast("decimal(38)").alias("above"), prefix.alias("prefix"))


def _nodes(prefixes: DataFrame, lengths: DataFrame) -> DataFrame:
    """depth, prefix, above, conv, n_convs, words, size (the turns at and below, of all conversations) of every node."""
    below = prefixes.groupBy("depth", "prefix").agg(
        F.min("above").alias("above"),
        F.min("conv").alias("conv"),
        F.count("*").alias("n_convs"),
        F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"),
    )
    root = lengths.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.sum(F.col("length") + 1).alias("size")).where("n_convs > 0")
    zero = F.lit(0).cast("decimal(38)")
    root = root.select(F.lit(0).cast("long").alias("depth"), zero.alias("prefix"), F.lit(None).cast("decimal(38)").alias("above"), "conv", "n_convs", F.lit(0).cast("long").alias("words"), "size")
    return below.unionByName(root)


def _linked(nodes: DataFrame) -> DataFrame:
    """The nodes with their parent's conversation and number of children."""
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above"), F.col("conv").alias("parent_conv"))
    counts = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("prefix")).agg(F.count("*").alias("n_children"))
    linked = nodes.join(parents, ["depth", "above"], "left").join(counts, ["depth", "prefix"], "left")
    return linked.withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def _cut_large_parts(nodes: DataFrame, prefixes: DataFrame, part_weight: int) -> tuple[DataFrame, DataFrame | None]:
    """Cut the tree until no part weighs more than ``part_weight``.

    Returns the nodes of the parts that are left, and the nodes cut at, whose
    totals are known. ``leaves`` and ``saved`` are what a node adds itself,
    ``sum_leaves`` and ``sum_saved`` what was added from cuts below.
    """
    ways = prefixes.select(F.col("conv").alias("way_conv"), F.col("depth").alias("way_depth"), F.col("above").alias("way_above"), F.col("prefix").alias("way_prefix"))
    uncut, cut_nodes = [], []
    while True:
        totals = nodes.groupBy(*_PART).agg(F.max("size").alias("total"))
        large = stage(totals.where(F.col("total") > part_weight), "large-parts")  # at most all turns / part_weight rows
        if large.isEmpty():
            uncut.append(nodes)
            break
        uncut.append(nodes.join(F.broadcast(large), _PART, "left_anti"))
        open_nodes = nodes.join(F.broadcast(large), _PART)
        # Nodes with more than half of the weight at and below them lie on one path; the cut is its lower end.
        heavy = 2 * F.col("size") > F.col("total")
        lower_end = F.min_by(F.struct("depth", "prefix", "size"), "size").alias("cut")
        cuts = stage(open_nodes.where(heavy).groupBy(*_PART).agg(lower_end), "cuts")
        way = (F.col("conv") == F.col("way_conv")) & (F.col("way_depth") == F.col("cut.depth") + 1) & (F.col("depth") > F.col("cut.depth"))
        below = F.coalesce(F.col("way_above") == F.col("cut.prefix"), F.lit(False))
        is_cut = (F.col("depth") == F.col("cut.depth")) & (F.col("prefix") == F.col("cut.prefix"))
        placed = open_nodes.join(F.broadcast(cuts), _PART).join(ways, way, "left").withColumns({"below": below, "is_cut": is_cut, "heavy": heavy})
        placed = stage(placed, "placed-nodes")
        totals = placed.where("below or is_cut").groupBy(*_PART).agg(F.sum("leaves").alias("add_leaves"), F.sum("saved").alias("add_saved"))
        moved = placed.join(F.broadcast(totals), _PART).withColumns(
            {
                "sum_leaves": F.col("sum_leaves") + F.when(F.col("heavy"), F.col("add_leaves")).otherwise(0),
                "sum_saved": F.col("sum_saved") + F.when(F.col("heavy"), F.col("add_saved")).otherwise(0),
                "size": F.col("size") - F.when(F.col("heavy"), F.col("cut.size")).otherwise(0),
                "part_depth": F.when(F.col("below"), F.col("way_depth")).otherwise(F.col("part_depth")),
                "part_prefix": F.when(F.col("below"), F.col("way_prefix")).otherwise(F.col("part_prefix")),
            }
        )
        moved = stage(moved.select(*nodes.columns, "is_cut"), "moved-nodes")
        cut_nodes.append(moved.where("is_cut").select(*nodes.columns))
        nodes = moved.where("not is_cut").select(*nodes.columns)
    return reduce(DataFrame.unionByName, uncut), reduce(DataFrame.unionByName, cut_nodes) if cut_nodes else None


def subtree_sums(parents: list[int], sizes: list[int], values: list[list[int]]) -> list[list[int]]:
    """For each list of ``values``, its sums over the subtree of every node.

    ``parents`` holds the position of each node's parent, -1 for a top;
    ``sizes`` are positive weights of the subtrees, by which the cuts are chosen.
    """
    sizes, children = list(sizes), [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    tops, cuts = [k for k, parent in enumerate(parents) if parent < 0], []
    while tops:
        top = cut = tops.pop()
        total = sizes[top]
        while (heavy := next((c for c in children[cut] if 2 * sizes[c] > total), None)) is not None:
            cut = heavy
        cuts.append((cut, top))
        node = cut
        while node != top:
            node = parents[node]
            sizes[node] -= sizes[cut]
        if cut != top:
            tops.append(top)
        tops.extend(c for c in children[cut] if sizes[c])
        sizes[cut] = 0
    sums = [[0] * len(parents) for _ in values]
    for found, own in zip(sums, values, strict=True):
        for cut, top in reversed(cuts):  # the parts that a cut left are finished before it
            total = own[cut] + sum(found[c] for c in children[cut])
            found[cut] = total
            while cut != top:
                cut = parents[cut]
                found[cut] += total
    return sums


def _finish_parts(block: pd.DataFrame) -> pd.DataFrame:
    """Add the totals within each part to its nodes."""
    places = pd.MultiIndex.from_arrays([block["conv"], block["depth"]])
    parents = places.get_indexer(pd.MultiIndex.from_arrays([block["parent_conv"].fillna(0).astype(np.int64), block["depth"] - 1]))
    parents[block["is_top"].to_numpy(bool)] = -1
    sums = subtree_sums(parents.tolist(), block["size"].tolist(), [block["leaves"].tolist(), block["saved"].tolist()])
    return pd.DataFrame({"conv": block["conv"], "depth": block["depth"], "sum_leaves": block["sum_leaves"] + sums[0], "sum_saved": block["sum_saved"] + sums[1]})


def _ends(prefixes: DataFrame, lengths: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the ids of the conversations that end at a node, in ascending order.

    Ids are joined to text in ranges of 65,536 ids. The hash of a node needs
    its ids in turn, so one task reads their text, one range after the other.
    """
    at_root = lengths.where("length = 0").select(F.lit("0:0").alias("node"), "conv")
    ends = prefixes.where("depth = length").select(_node_name().alias("node"), "conv").union(at_root)
    ranges = ends.groupBy("node", F.floor(F.col("conv") / (1 << 16)).alias("range"))
    texts = ranges.agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            found = []
            for name, ids in zip(batch["node"], batch["ids"], strict=True):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    ordered = texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInPandas(digest, "node string, ends_sha256 string")


def _node_name() -> Column:
    return F.concat_ws(":", F.col("depth").cast("string"), F.col("prefix").cast("string"))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_weight: int = PART_WEIGHT,
) -> DataFrame:
    """One row for each distinct beginning of a conversation; the one without turns is the root.

    conv_id is the smallest conversation that begins so, depth the number of
    turns; together they name the node. parent_conv_id (null for the root)
    names its parent. n_convs counts the conversations that begin so, n_children
    the nodes right below, n_leaves the nodes without children at or below.
    saved_tokens says how many words of the turns at and below are repeats;
    ends_sha256 is a digest of the ids of the conversations that end there.

    Turns are taken in the order of ``turn``, nulls first and ties by hash of
    role and text; repeated rows are turns of their own. Null roles and texts
    count as empty. Turns without a conversation are left out. ``conversations``
    may add ids (in column ``key``) that have no turns; these end at the root.
    Without any conversation the result is empty.
    """
    named = turns.select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    prefixes = stage(_prefixes(named.where("conv is not null")), "prefixes")
    lengths = prefixes.where("depth = length").select("conv", "length")
    if conversations is not None:
        known = conversations.select(F.col(key).cast("long").alias("conv")).where("conv is not null").distinct()
        lengths = lengths.union(known.join(lengths, "conv", "left_anti").select("conv", F.lit(0).cast("long").alias("length")))
    zero, long_zero = F.lit(0).cast("decimal(38)"), F.lit(0).cast("long")
    linked = _linked(stage(_nodes(prefixes, lengths), "nodes"))
    nodes = stage(linked.withColumns({"part_depth": long_zero, "part_prefix": zero}), "linked-nodes")
    tree = nodes.select(
        *("conv", "depth", "prefix", "parent_conv", "size"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        long_zero.alias("sum_leaves"),
        long_zero.alias("sum_saved"),
        *_PART,
    )
    parts, cut_nodes = _cut_large_parts(tree, prefixes, part_weight)
    parts = stage(parts.withColumn("is_top", (F.col("depth") == F.col("part_depth")) & (F.col("prefix") == F.col("part_prefix"))), "parts")
    blocks = max(1, -(-parts.count() // part_weight))
    sums = (
        parts.withColumn("block", F.pmod(F.xxhash64(*_PART), F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(_finish_parts, "conv long, depth long, sum_leaves long, sum_saved long")
    )
    if cut_nodes is not None:
        sums = sums.unionByName(cut_nodes.select("conv", "depth", "sum_leaves", "sum_saved"))
    facts = nodes.join(sums, ["conv", "depth"]).withColumn("node", _node_name())
    return facts.join(_ends(prefixes, lengths), "node", "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.col("sum_leaves").alias("n_leaves"),
        F.col("sum_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
    )
