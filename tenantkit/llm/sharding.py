"""Placement of rows in shards through a lookup table of prime size.

Each shard ranks all slots of the table in an order of its own and the shards
take turns to claim their best free slot, so every shard gets almost the same
number of slots, and adding or removing a shard moves few of the others'
(Eisenbud et al., 2016). A row's shard is then one look at the slot that its
key hashes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS_PER_SHARD = 100  # shards differ by at most one slot in about this many


def table_size(shards: int) -> int:
    """The smallest prime of at least ``SLOTS_PER_SHARD`` slots a shard."""
    n = max(2, shards * SLOTS_PER_SHARD)
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def fill_table(names: Sequence[str], size: int) -> list[int]:
    """For each slot, the position in ``names`` of the shard that claimed it."""
    orders = []
    for name in names:
        start, step = zlib.crc32(f"start {name}".encode()) % size, zlib.crc32(f"step {name}".encode()) % (size - 1) + 1
        orders.append((slot % size for slot in range(start, start + step * size, step)))
    owner, claimed = [-1] * size, 0
    while True:
        for shard, order in enumerate(orders):
            slot = next(s for s in order if owner[s] < 0)
            owner[slot] = shard
            claimed += 1
            if claimed == size:
                return owner


def lookup_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """The table as rows (slot int, shard int): ``table_size(len(names))`` of them."""
    if not names or len(set(names)) < len(names):
        raise ValueError("shards need distinct names, and there must be at least one")
    owners = ",".join(map(str, fill_table(names, table_size(len(names)))))
    return spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "shard")).withColumn("shard", F.col("shard").cast("int"))


def assign_shards(rows: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``rows`` with their ``slot`` and ``shard``; columns of these names in ``rows`` are replaced.

    Rows with equal keys share a shard, as do rows whose keys are all null. The
    table is broadcast; its size depends on the number of shards alone.
    """
    table = lookup_table(rows.sparkSession, names)
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(table_size(len(names)))).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(placed: DataFrame, folder: str, max_records: int = 1_000_000) -> None:
    """One folder ``shard=N`` for each shard; Spark splits a shard too large for one task."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").option("maxRecordsPerFile", max_records).parquet(folder)
