"""Position numbers (1, 2, 3, ...) over a total order, computed without a single-partition window.

Rows are range-partitioned and sorted by the order columns. Within a
partition, ``monotonically_increasing_id`` gives each row's index (the low
33 bits) and its partition (the high bits). A table with one row per
partition holds the partition sizes; its running sum is each partition's
offset. That table is as small as the partition count, so it is broadcast.

Range boundaries come from sampling, so the tagged rows are materialized
once, by a checkpoint on storage that all nodes share, and both the sizes and
the numbering read that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.session import require_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with column ``name`` = 1-based position in ``order`` (which should be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("__mid"), 33).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)).alias("__local"),
    )
    require_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, F.col("__offset") + F.col("__local") + 1).drop(
        "__mid", "__part", "__local", "__offset"
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str, partitions: int | None = None
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row within its ``keys`` group, by ``order``.

    Unlike ``row_number`` over a window, no group is sorted in one task: rows
    are numbered over the global order (keys, then ``order``), which range
    partitioning spreads over many tasks even when one group holds most rows,
    and each group's first number, a map-side ``min``, is subtracted.
    """
    global_order = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = number_rows(df, global_order, "__n", partitions)
    firsts = numbered.groupBy(*keys).agg(F.min("__n").alias("__first"))
    joined = numbered.join(firsts, [numbered[k].eqNullSafe(firsts[k]) for k in keys]).drop(*[firsts[k] for k in keys])
    return joined.withColumn(name, (F.col("__n") - F.col("__first") + 1).cast("int")).drop("__n", "__first")
