"""Wide tables of listings: a typed column for every field that any record of a kind holds.

No schema is declared. The fields and their types are found in the records
themselves, nested ones included, so that a field that the service adds later
becomes a column with the next run.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.sources import storage
from tenantkit.sources.listings import leaves_of

KEY_COLUMNS = ["listing_id", "ord", "complete"]
STORED_SCHEMA = "listing_id string, ord bigint, complete boolean, leaves array<struct<column:string,value:string>>, kind string"
FIELD = "field"  # column metadata: the name that the records give the field
JSON_TEXT = "json"


def _value_type(value: Column) -> Column:
    """The type of a leaf's JSON text; null for a missing value."""
    whole = value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    return (
        F.when(value.startswith('"'), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), JSON_TEXT)
        .when(whole, "bigint")
        .when(value.isNotNull(), "double")
    )


def _common_type(types: set[str]) -> str:
    if types == {"bigint", "double"}:
        return "double"
    return next(iter(types), "string") if len(types) < 2 else JSON_TEXT


def find_columns(records: DataFrame) -> dict[str | None, dict[str, str]]:
    """For every kind the type of each field: boolean, bigint, double, string, or json for arrays and mixed values.

    ``records`` has ``kind`` and ``leaves``. The result, which is the schema of
    the tables, is all that reaches the driver; fields without any value are strings.
    """
    leaves = records.select("kind", F.explode("leaves").alias("leaf"))
    found = leaves.groupBy("kind", "leaf.column").agg(F.collect_set(_value_type(F.col("leaf.value"))).alias("types"))
    columns = {row.kind: {} for row in records.select("kind").distinct().collect()}
    for row in found.collect():
        columns[row.kind][row.column] = _common_type(set(row.types))
    return columns


def stored_names(fields: list[str]) -> dict[str, str]:
    """A column name for each field, unique whatever the case, since most SQL engines ignore it.

    A name that is taken, also by a key column, gets the first free number as its ending.
    """
    names, taken = {}, set(KEY_COLUMNS)
    for field in sorted(fields):
        name, number = field or "_", 1
        while name.lower() in taken:
            number += 1
            name = f"{field}_{number}"
        taken.add(name.lower())
        names[field] = name
    return names


def _typed(value: Column, kind: str) -> Column:
    if kind == JSON_TEXT:
        return value
    if kind == "string":
        return F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")[0]
    return value.cast(kind)


def wide_table(records: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per record with its keys and a column for each of ``columns``; missing fields are null."""
    values = records.select(*KEY_COLUMNS, F.map_from_entries("leaves").alias("values"))
    names = stored_names(list(columns))
    return values.select(
        *KEY_COLUMNS,
        *[
            _typed(F.try_element_at("values", F.lit(field)), columns[field]).alias(name, metadata={FIELD: field})
            for field, name in names.items()
        ],
    )


def publish_listing_tables(records: DataFrame, output: str) -> dict[str | None, str]:
    """Write a wide table for every kind of listing and return the tables' paths.

    ``records`` are ingested listings; those of incomplete listings are kept,
    with ``complete`` false. Below ``output``, which must not hold tables yet,
    ``records`` gets the flattened records by kind, from which both the
    columns are found and the tables written, and ``tables`` the tables.
    """
    spark = records.sparkSession
    flat = storage.join(output, "records")
    taken = records.where("ord is not null").select(*KEY_COLUMNS, leaves_of(F.col("record")).alias("leaves"), "kind")
    taken.write.partitionBy("kind").parquet(flat)
    stored = spark.read.schema(STORED_SCHEMA).parquet(flat)
    paths = {}
    for kind, columns in find_columns(stored).items():
        paths[kind] = storage.join(output, "tables", quote(kind or "unnamed", safe=""))
        wide_table(stored.where(F.col("kind").eqNullSafe(F.lit(kind))), columns).write.parquet(paths[kind])
    return paths


def table_rows(table: DataFrame) -> DataFrame:
    """(listing_id, ord, row) of a wide table; row is a JSON object of all fields, by the names that the records give them."""
    fields = [(c.name.replace("`", "``"), c.metadata[FIELD]) for c in table.schema if FIELD in c.metadata]
    members = F.struct(*[F.col(f"`{name}`").alias(field) for name, field in fields])
    row = F.to_json(members, {"ignoreNullFields": "false"}) if fields else F.lit("{}")
    return table.select("listing_id", "ord", row.alias("row"))
