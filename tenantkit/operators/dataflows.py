"""Dataflow data destinations in ``mashup.pq``: extract, mask, fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.operators.templating import definition_files, fold_per_file, item_dir_stem, text_result

MASHUP_PATH = "mashup.pq"
ITEM_TYPE = "Dataflow"
KEYS = ["branch", "item_path"]

# Destination id keys, in masking order.
ID_KEYS = ["workspaceId", "lakehouseId", "warehouseId", "semanticModelId"]

# A destination block: from its shared declaration to the first later "in <step>;".
DESTINATION_BLOCK = r"(?sU)shared\s+(\w+)_DataDestination\s*=\s*let(.*?)in\s*\w+;"


def _first_id(body: Column, key: str) -> Column:
    return F.nullif(F.regexp_extract(body, rf'(?U){key}\s*=\s*"([0-9a-f-]+)"', 1), F.lit(""))


def destinations_of(text: Column) -> Column:
    """Array of (query_name, ids..., destination_type) of a mashup text's destinations with an id."""
    blocks = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(DESTINATION_BLOCK), 1).alias("query_name"),
        F.regexp_extract_all(text, F.lit(DESTINATION_BLOCK), 2).alias("body"),
    )

    def dest(b: Column) -> Column:
        ids = {k: _first_id(b["body"], k) for k in ID_KEYS}
        kind = (
            F.when(ids["semanticModelId"].isNotNull(), F.lit("SemanticModel"))
            .when(ids["warehouseId"].isNotNull(), F.lit("Warehouse"))
            .when(ids["lakehouseId"].isNotNull(), F.lit("Lakehouse"))
        )
        return F.struct(b["query_name"].alias("query_name"), *[v.alias(k) for k, v in ids.items()], kind.alias("destination_type"))

    return F.filter(F.transform(blocks, dest), lambda d: F.coalesce(*[d[k] for k in ID_KEYS]).isNotNull())


def extract_dataflow_variables(repo_files: DataFrame) -> DataFrame:
    """Every data destination of each dataflow with its ids and destination type."""
    files = definition_files(repo_files, MASHUP_PATH, ITEM_TYPE)
    rows = files.select(
        *KEYS,
        item_dir_stem(F.col("item_path"), ITEM_TYPE).alias("dataflow"),
        F.posexplode(destinations_of(F.col("text"))).alias("pos", "d"),
    )
    return rows.select(
        *KEYS,
        (F.col("pos") + 1).cast("int").alias("position"),
        "dataflow",
        "d.query_name",
        *[F.col(f"d.{k}").alias(k) for k in ID_KEYS],
        "d.destination_type",
    )


def _steps_of(text: Column) -> Column:
    """(query_name, key, value) per non-null id, in destination order then key order."""
    return F.flatten(
        F.transform(
            destinations_of(text),
            lambda d: F.filter(
                F.array(*[F.struct(d["query_name"].alias("query_name"), F.lit(k).alias("key"), d[k].alias("value")) for k in ID_KEYS]),
                lambda s: s["value"].isNotNull(),
            ),
        )
    )


def _placeholder_of(dataflow: Column, p: Column) -> Column:
    return F.concat(F.lit("#{"), dataflow, F.lit("_"), p["query_name"], F.lit("_"), p["key"], F.lit("}#"))


def _mask_step(dataflow: Column):
    def step(acc: Column, p: Column) -> Column:
        found = F.concat(p["key"], F.lit(' = "'), p["value"], F.lit('"'))
        return F.replace(acc, found, F.concat(p["key"], F.lit(' = "'), _placeholder_of(dataflow, p), F.lit('"')))

    return step


def _fill_step(dataflow: Column):
    def step(acc: Column, p: Column) -> Column:
        found = F.concat(p["key"], F.lit(' = "'), _placeholder_of(dataflow, p), F.lit('"'))
        return F.replace(acc, found, F.concat(p["key"], F.lit(' = "'), p["value"], F.lit('"')))

    return step


def mask_text(text: Column, item_path: Column) -> Column:
    """The mashup text with every destination id replaced by its placeholder."""
    return F.aggregate(_steps_of(text), text, _mask_step(item_dir_stem(item_path, ITEM_TYPE)))


def parameters_of(text: Column) -> Column:
    """Array of (position, name, value) of a mashup text's non-null destination ids; destinations count from 1."""

    def ids(d: Column, i: Column) -> Column:
        return F.array(
            *[
                F.struct((i + 1).alias("position"), F.concat(d["query_name"], F.lit(f"_{k}")).alias("name"), d[k].alias("value"))
                for k in ID_KEYS
            ]
        )

    return F.filter(F.flatten(F.transform(destinations_of(text), ids)), lambda p: p["value"].isNotNull())


def fill_text(text: Column, values: Column, item_path: Column) -> Column:
    """A masked mashup with ``values``, an array of (name ``<query>_<key>``, value), restored."""
    fill = _fill_step(item_dir_stem(item_path, ITEM_TYPE))

    def step(acc: Column, p: Column) -> Column:
        key = F.substring_index(p["name"], "_", -1)
        query = F.regexp_replace(p["name"], r"_[^_]*\z", "")
        return fill(acc, {"query_name": query, "key": key, "value": p["value"]})

    return F.aggregate(values, text, step)


def mask_dataflow_variables(repo_files: DataFrame) -> DataFrame:
    """Each dataflow with every destination id replaced by ``#{<dataflow>_<query>_<key>}#``."""
    files = definition_files(repo_files, MASHUP_PATH, ITEM_TYPE)
    return text_result(
        files.select(*KEYS, "text", mask_text(F.col("text"), F.col("item_path")).alias("new_text")), KEYS
    )


def destination_values(variables: DataFrame) -> DataFrame:
    """Long form (keys, step, key, query_name, dataflow, value) of the non-null destination ids."""
    return variables.select(
        *KEYS,
        "position",
        "dataflow",
        "query_name",
        F.posexplode(F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in ID_KEYS])).alias(
            "k", "kv"
        ),
    ).where(F.col("kv.value").isNotNull()).select(
        *KEYS,
        (F.col("position") * len(ID_KEYS) + F.col("k")).alias("step"),
        "dataflow",
        "query_name",
        F.col("kv.key").alias("key"),
        F.col("kv.value").alias("value"),
    )


def fill_dataflow_variables(masked: DataFrame, variables: DataFrame) -> DataFrame:
    """Masked dataflows with the destination ids restored in place of their placeholders."""
    files = masked.select(*KEYS, F.col("content").alias("text"))
    steps = destination_values(variables)

    def step(acc: Column, p: Column) -> Column:
        return _fill_step(p["dataflow"])(acc, p)

    folded = fold_per_file(files, steps, KEYS, "step", ["dataflow", "query_name", "key", "value"], step)
    return text_result(folded, KEYS)
