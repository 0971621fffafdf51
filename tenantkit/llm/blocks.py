"""Blocks of rows to be compared with each other, none larger than a task can hold.

Rows that share a bucket must meet. Small buckets are put together in blocks;
a large one is cut into chunks, and each pair of chunks meets in a block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.llm.staging import stage


def candidate_blocks(postings: DataFrame, most: int, merge_equal: bool = False) -> DataFrame:
    """Rows (block, bucket, side, id) for ``postings`` (bucket long, id long, weight long).

    Buckets with a single row are dropped, with ``merge_equal`` also all but
    one of the buckets with the same rows. ``most`` is the weight that a chunk
    and a block of small buckets have at most, on average. In a block with
    sides 1 and 2, only rows of different sides still have to be compared; side
    0 is to be compared with itself.
    """
    members = (F.count("*").alias("n"), F.sum("weight").alias("total"), F.sum(F.xxhash64("id").cast("decimal(38)")).alias("members"))
    buckets = postings.groupBy("bucket").agg(*members).where("n > 1")
    if merge_equal:
        buckets = buckets.groupBy("n", "total", "members").agg(F.min("bucket").alias("bucket"))
    buckets = stage(buckets.select("bucket", "total"), "buckets")
    cells = -(-(buckets.agg(F.sum("total")).first()[0] or 1) // most)
    chunks = F.ceil(F.col("total") / most)
    rows = (
        postings.join(buckets, "bucket")
        .withColumn("mine", F.pmod(F.xxhash64("id"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    )
    low, high = F.least("mine", "other"), F.greatest("mine", "other")
    return rows.select(
        F.when(chunks == 1, F.pmod(F.xxhash64("bucket"), F.lit(cells))).otherwise(F.xxhash64("bucket", low, high)).alias("block"),
        "bucket",
        F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side"),
        "id",
    )
