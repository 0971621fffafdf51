"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms, and
hashed to the axis that it lies closest to; a few such hashes name a bucket
(Andoni et al., 2015). Besides its own bucket, a vector visits those that it
misses most narrowly. Every pair that shares a bucket is checked by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.blocks import candidate_blocks
from tenantkit.llm.components import connected_components
from tenantkit.llm.staging import stage
from tenantkit.llm.words import mix

ship_by_value(__name__)

BLOCK_VECTORS = 2048
MISSED = 0.001  # the share of pairs at cosine 0.95 that may be missed, by estimate
_AGREE = 0.7  # how often two vectors at cosine 0.95 agree on one hash


def hashing_plan(count: int, dimensions: int) -> tuple[int, int]:
    """(hashes for a bucket, tables): buckets keep a bounded size and pairs are found equally often at any count."""
    hashes = max(2, ceil(log(max(count, 2)) / log(2 * dimensions)) - 1)
    return hashes, ceil(log(MISSED) / log(1 - _AGREE**hashes))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the row length must be a power of two."""
    rows, n = x.shape
    step = 1
    while step < n:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(rows, n) / np.sqrt(n)


def buckets(units: np.ndarray, hashes: int, tables: int, seed: int = 0) -> np.ndarray:
    """For each unit vector the buckets it visits: in each table its own, and one for each hash with the runner-up there."""
    n, dimensions = units.shape
    width = 1 << max(1, (dimensions - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dimensions] = units
    random = np.random.default_rng([seed, dimensions])
    out = []
    for table in range(tables):
        codes = np.empty((2, hashes, n), np.uint64)  # the nearest axis and the next one
        for h in range(hashes):
            x = padded
            for _ in range(3):
                x = hadamard(x * random.choice([-1.0, 1.0], width))
            size = np.abs(x)
            for place in range(2):
                axis = size.argmax(axis=1)
                codes[place, h] = 2 * axis + (x[np.arange(n), axis] > 0)
                size[np.arange(n), axis] = -1
        for swapped in range(-1, hashes):
            bucket = np.full(n, table * 65537 + dimensions, np.uint64)
            for h in range(hashes):
                bucket = mix(bucket + codes[int(h == swapped), h])
            out.append(bucket)
    return np.stack(out, axis=1).view(np.int64)


def _units(rows: pd.Series) -> np.ndarray:
    x = np.stack(rows.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _first_common(mine: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of rows the smallest bucket in both."""
    out = np.empty(len(mine), np.int64)
    for k in range(0, len(mine), 8192):
        a, b = mine[k : k + 8192, :, None], other[k : k + 8192, None, :]
        out[k : k + 8192] = np.where((a == b).any(axis=2), a[:, :, 0], np.iinfo(np.int64).max).min(axis=1)
    return out


def _compare(block: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Links found in a block: for each vector the copies it links with, and a smaller vector of its group."""
    for bucket, rows in block.groupby("bucket"):
        for _, same in rows.groupby(rows["embedding"].map(len)):
            sides = same["side"].to_numpy()
            ids, copies, visits = same["id"].to_numpy(), same["copies"].to_numpy(), np.stack(same["visits"].to_numpy())
            units = _units(same["embedding"])
            left, right = np.flatnonzero(sides < 2), np.flatnonzero(sides != 1)
            i, j = np.nonzero(units[left] @ units[right].T >= threshold)
            i, j = left[i], right[j]
            pairs = ids[i] < ids[j] if not sides.any() else ids[i] != ids[j]
            i, j = i[pairs], j[pairs]
            if not len(i):
                continue
            # A pair may meet in several buckets; it counts in the first.
            counted = _first_common(visits[i], visits[j]) == bucket
            links = np.bincount(i[counted], copies[j[counted]], len(ids)) + np.bincount(j[counted], copies[i[counted]], len(ids))
            rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
            lowest = rank.copy()
            while True:
                before = lowest.copy()
                np.minimum.at(lowest, i, lowest[j])
                np.minimum.at(lowest, j, lowest[i])
                if (before == lowest).all():
                    break
            root = np.sort(ids)[lowest]
            linked = np.unique(np.concatenate([i, j]))
            yield pd.DataFrame({"a": ids[linked], "b": root[linked], "links": links[linked].astype(np.int64)})


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for each vector.

    Vectors link at a cosine of at least ``threshold``, in double precision.
    Null, zero or non-finite vectors, and those with a null component, link with
    nothing, nor do vectors of different lengths. component_id is the smallest
    id reachable by links; the row with that id is kept. Equal vectors are
    compared once and count as often as they occur.
    """
    values = F.col("embedding")
    valid = values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).alias("embedding")).select(
        "id",
        F.when(F.coalesce(valid, F.lit(False)) & F.col("id").isNotNull(), values).alias("embedding"),
    )
    rows = rows.withColumn("low", F.xxhash64("embedding")).withColumn("high", F.xxhash64(F.lit(1), "embedding"))
    known = rows.where("embedding is not null")
    equal = known.groupBy("low", "high").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    first = stage(equal, "distinct-vectors")
    count = first.count()
    longest = known.agg(F.max(F.size("embedding"))).first()[0] or 1
    hashes, tables = hashing_plan(count, longest)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                yield same.assign(visits=list(buckets(_units(same["embedding"]), hashes, tables)))

    one = known.join(first, ["low", "high"]).where("id = first").dropDuplicates(["low", "high"]).select("id", "copies", "embedding")
    kind = vectors.schema[embedding].dataType.simpleString()
    visited = stage(one.mapInPandas(visit, f"id long, copies long, embedding {kind}, visits array<long>"), "visits")
    postings = visited.select(F.explode(F.array_distinct("visits")).alias("bucket"), "id", F.lit(1).alias("weight"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = list(_compare(block, threshold))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "links": []}).astype(np.int64)

    meetings = candidate_blocks(postings, BLOCK_VECTORS).join(visited, "id")
    found = stage(meetings.groupBy("block").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    roots = connected_components(found.select("a", "b"))
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    facts = (
        first.join(roots, first["first"] == roots["node"], "left")
        .join(links, first["first"] == links["a"], "left")
        .select("low", "high", F.coalesce("root", "first").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    component = F.coalesce("root", "id")
    return (
        rows.withColumn("low", F.when(F.col("embedding").isNotNull(), F.col("low")))
        .select("id", "low", "high")
        .join(stage(facts, "vector-components"), ["low", "high"], "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
    )
