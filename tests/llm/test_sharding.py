"""Shards written and read back, with most rows in one of them."""

from collections import Counter

from pyspark.sql import functions as F

from tenantkit.llm import sharding


def test_shards_hold_every_row(spark, tmp_path):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.when(F.col("id") % 3 == 1, F.lit(7))).alias("key"),
        F.when(F.col("id") % 11 > 0, F.concat(F.lit("text ü\n"), F.col("id"))).alias("text"),
        F.lit("old").alias("slot"),
    )
    names = [f"s{n}" for n in range(5)]
    placed = sharding.assign_shards(rows, ["key"], names)
    sharding.write_shards(placed, str(tmp_path / "shards"), max_records=400)
    stored = spark.read.schema(placed.schema).parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.key, r.text) for r in stored) == Counter((r.key, r.text) for r in rows.collect())
    table = sharding.fill_table(names, sharding.table_size(len(names)))
    assert all(r.shard == table[r.slot] for r in stored)
    shard_of = {}
    assert all(shard_of.setdefault(r.key, r.shard) == r.shard for r in stored)
    assert max(len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "shards").glob("shard=*")) >= 3


def test_empty_table_gives_no_shards(spark):
    rows = spark.createDataFrame([], "key long, text string")
    assert sharding.assign_shards(rows, ["key"], ["a", "b"]).columns == ["key", "text", "slot", "shard"]
    assert sharding.assign_shards(rows, ["key"], ["a", "b"]).isEmpty()
