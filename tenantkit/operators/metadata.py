"""Semantic model metadata: table and partition rowsets, refresh selection, model queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantkit.sources.bucket_table import BucketTable

STORED_PARTITION = "model_id string, ID long, TableID long, Name string, table_name string, RefreshedTime timestamp, ModifiedTime timestamp, refresh long"


def model_tables(model_metadata: DataFrame) -> DataFrame:
    return model_metadata.where(F.col("rowset") == "TABLES").select("model_id", "ID", "Name")


def model_partitions(model_metadata: DataFrame) -> DataFrame:
    return model_metadata.where(F.col("rowset") == "PARTITIONS").select(
        "model_id", "ID", "TableID", "Name", "RefreshedTime", "ModifiedTime"
    )


def _with_table_name(parts: DataFrame, tables: DataFrame, name: str) -> DataFrame:
    t = tables.select("model_id", F.col("ID").alias("TableID"), F.col("Name").alias(name))
    return parts.join(t, ["model_id", "TableID"], "left")


def enrich_partitions(model_metadata: DataFrame) -> DataFrame:
    """Every partition with its table name, numbered per model in the fixed metadata order."""
    parts = _with_table_name(model_partitions(model_metadata), model_tables(model_metadata), "TableName")
    w = Window.partitionBy("model_id").orderBy(
        F.col("TableName").asc_nulls_last(),
        F.col("Name").asc_nulls_last(),
        F.col("RefreshedTime").desc_nulls_last(),
        F.col("ModifiedTime").desc_nulls_last(),
        F.col("ID").asc(),
    )
    return parts.select(
        "model_id",
        F.row_number().over(w).cast("int").alias("position"),
        "ID",
        "TableID",
        "TableName",
        "Name",
        "RefreshedTime",
        "ModifiedTime",
    )


def scan_table_metadata(model_metadata: DataFrame) -> DataFrame:
    """Per model table: its partitions' count and modification and refresh times.

    Partitions that point at no table are reported under a null table.
    """
    parts = _with_table_name(model_partitions(model_metadata), model_tables(model_metadata), "table_name")
    tables = model_tables(model_metadata).select(
        "model_id", F.col("ID").alias("table_id"), F.col("Name").alias("table_name")
    )
    stats = parts.groupBy("model_id", F.col("TableID").alias("table_id"), "table_name").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.min("ModifiedTime").alias("first_modified"),
        F.max("ModifiedTime").alias("last_modified"),
        F.max("RefreshedTime").alias("last_refreshed"),
        F.count_if(F.col("RefreshedTime").isNull()).cast("int").alias("never_refreshed"),
    )
    return tables.join(stats, ["model_id", "table_id", "table_name"], "full_outer").select(
        "model_id",
        "table_id",
        "table_name",
        F.coalesce(F.col("partitions"), F.lit(0)).alias("partitions"),
        "first_modified",
        "last_modified",
        "last_refreshed",
        F.coalesce(F.col("never_refreshed"), F.lit(0)).alias("never_refreshed"),
    )


def scan_stored_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Files of a stored, directory-partitioned dataset grouped by partition directory.

    Reads only Spark's hidden ``_metadata`` column, so no data is decoded.
    """
    files = spark.read.parquet(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    directory = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
    return files.groupBy(directory.alias("partition_dir")).agg(
        F.count_distinct("file_path").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("modified").alias("last_modified"),
    )


def refresh_partitions(
    model_metadata: DataFrame,
    model_ids: Sequence[str] | DataFrame,
    refresh_time,
    objects: Sequence[tuple[str, str | None]] | DataFrame = (),
) -> DataFrame:
    """Partitions of the listed models, the selected ones stamped with ``refresh_time``.

    ``objects`` lists (table name, partition name or None for the whole table);
    empty selects the whole model. Partitions without a table are refreshed
    only with the whole model.
    """
    spark = model_metadata.sparkSession
    parts = _with_table_name(model_partitions(model_metadata), model_tables(model_metadata), "table_name")
    if isinstance(model_ids, DataFrame):
        ids = model_ids.select(F.col(model_ids.columns[0]).alias("model_id")).distinct()
        parts = parts.join(ids, "model_id", "left_semi")
    else:
        parts = parts.where(F.col("model_id").isin(list(model_ids)))
    if isinstance(objects, DataFrame):
        objs = objects.toDF("o_table", "o_partition")
        whole_model = objs.isEmpty()
    else:
        objects = list(objects)
        whole_model = len(objects) == 0
        objs = spark.createDataFrame(objects, "o_table string, o_partition string")
    if whole_model:
        selected = parts.withColumn("refreshed", F.lit(True))
    else:
        whole_tables = objs.where(F.col("o_partition").isNull()).select(
            F.col("o_table").alias("table_name"), F.lit(True).alias("t_sel")
        ).distinct()
        named = objs.where(F.col("o_partition").isNotNull()).select(
            F.col("o_table").alias("table_name"), F.col("o_partition").alias("Name"), F.lit(True).alias("p_sel")
        ).distinct()
        selected = (
            parts.join(whole_tables, "table_name", "left")
            .join(named, ["table_name", "Name"], "left")
            .withColumn(
                "refreshed",
                F.col("table_name").isNotNull() & (F.coalesce(F.col("t_sel"), F.lit(False)) | F.coalesce(F.col("p_sel"), F.lit(False))),
            )
        )
    return selected.select(
        "model_id",
        "ID",
        "TableID",
        "Name",
        "table_name",
        F.when(F.col("refreshed"), F.lit(refresh_time).cast("timestamp")).otherwise(F.col("RefreshedTime")).alias(
            "RefreshedTime"
        ),
        "ModifiedTime",
        F.col("refreshed").cast("boolean").alias("refreshed"),
    )


def stored_partitions(spark: SparkSession, path: str, buckets: int = 256) -> BucketTable:
    """The stored partition table at ``path``; ``refresh`` numbers the refresh that wrote a row."""
    return BucketTable(spark, path, STORED_PARTITION, ["model_id", "ID"], buckets)


def write_refreshed_partitions(refreshed: DataFrame, path: str) -> None:
    """Put the refreshed partitions into the stored partition table at ``path``; all others stay as they are.

    Only the hash buckets that hold refreshed partitions are rewritten.
    """
    table = stored_partitions(refreshed.sparkSession, path)
    refresh = table.last_batch() + 1
    columns = [field.split()[0] for field in STORED_PARTITION.split(", ")]

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("model_id", "ID").agg(F.max_by(F.struct(*columns[2:]), "refresh").alias("row")).select("model_id", "ID", "row.*")

    selected = refreshed.where("refreshed").withColumn("refresh", F.lit(refresh).cast("long"))
    table.update(selected.select(*columns), newest, refresh)


def run_model_query(
    spark: SparkSession,
    model_tables_by_name: dict[str, DataFrame],
    query: str,
    as_json: bool = False,
    include_nulls: bool = True,
    args: dict | None = None,
) -> DataFrame:
    """Run a Spark SQL query over a named set of tables.

    Returns the query's rows, or one ``json`` column per row with nulls kept
    (``include_nulls``) or dropped.
    """
    for name, df in model_tables_by_name.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(query, args=args) if args else spark.sql(query)
    if not as_json:
        return result
    return result.select(
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in result.columns]), {"ignoreNullFields": str(not include_nulls).lower()}).alias(
            "json"
        )
    )
