"""Data pipeline copy activities in ``pipeline-content.json``: extract, mask, fill.

Extraction and filling are Spark expressions. Masking must set four fields of
nested activities addressed by index while keeping every other byte of the
document; Spark has no JSON set-by-path, so that one step is a vectorised
per-document Python helper that finds the values' places in the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tenantkit.functions.shipping import ship_by_value
from tenantkit.operators.templating import definition_files, fold_per_file, text_result
from tenantkit.sources.json_documents import STRICT_JSON_OPTIONS, parse_document

PIPELINE_PATH = "pipeline-content.json"
KEYS = ["branch", "item_path"]

# Masked columns and where each lives inside a nested activity.
MASKED_FIELDS = {
    "source_database": ("typeProperties", "source", "datasetSettings", "typeProperties", "database"),
    "source_connection": ("typeProperties", "source", "datasetSettings", "externalReferences", "connection"),
    "sink_workspace_id": (
        "typeProperties", "sink", "datasetSettings", "linkedService", "properties", "typeProperties", "workspaceId",
    ),
    "sink_artifact_id": (
        "typeProperties", "sink", "datasetSettings", "linkedService", "properties", "typeProperties", "artifactId",
    ),
}
SINK_NAME = ("typeProperties", "sink", "datasetSettings", "linkedService", "name")


def _json_path(parts: tuple[str, ...]) -> str:
    return "$." + ".".join(parts)


def _text(v: Column, parts: tuple[str, ...]) -> Column:
    return F.try_variant_get(v, _json_path(parts), "string")


def extract_activity_variables(repo_files: DataFrame) -> DataFrame:
    """One row per nested activity of every pipeline with its source and sink settings."""
    files = definition_files(repo_files, PIPELINE_PATH, "DataPipeline").withColumn(
        "doc", parse_document(F.col("text"))
    )
    acts = files.select(
        *KEYS,
        F.posexplode(F.try_variant_get("doc", "$.properties.activities", "array<variant>")).alias("activity_index", "act"),
    )
    subs = acts.select(
        *KEYS,
        "activity_index",
        F.try_variant_get("act", "$.name", "string").alias("activity_name"),
        F.posexplode(F.try_variant_get("act", "$.typeProperties.activities", "array<variant>")).alias(
            "subactivity_index", "sub"
        ),
    )
    s = F.col("sub")
    return subs.select(
        *KEYS,
        F.col("activity_index").cast("int").alias("activity_index"),
        "activity_name",
        F.col("subactivity_index").cast("int").alias("subactivity_index"),
        F.try_variant_get(s, "$.name", "string").alias("subactivity_name"),
        _text(s, MASKED_FIELDS["source_database"]).alias("source_database"),
        _text(s, MASKED_FIELDS["source_connection"]).alias("source_connection"),
        _text(s, SINK_NAME).alias("sink_name"),
        _text(s, MASKED_FIELDS["sink_workspace_id"]).alias("sink_workspace_id"),
        _text(s, MASKED_FIELDS["sink_artifact_id"]).alias("sink_artifact_id"),
    )


_gap = re.compile(r"[ \t\n\r]*").match


def _decode(text: str, at: int) -> tuple[object, int]:
    """The JSON value that starts at ``at``, and its end."""
    return json.JSONDecoder().raw_decode(text, at)


def _members(text: str, at: int) -> Iterator[tuple[str | int, int, int]]:
    """Key (or index), start and end of each value directly in the object or array at ``at``; none for other values."""
    if text[at] not in "{[":
        return
    keyed, index = text[at] == "{", 0
    at = _gap(text, at + 1).end()
    while text[at] not in "}]":
        key = index
        if keyed:
            key, at = _decode(text, at)
            at = _gap(text, _gap(text, at).end() + 1).end()
        end = _decode(text, at)[1]
        yield key, at, end
        at = _gap(text, end).end()
        if text[at] == ",":
            at = _gap(text, at + 1).end()
        index += 1


def _find(text: str, at: int, path: tuple[str, ...]) -> tuple[int, int] | None:
    """Start and end of the value at ``path`` below the value at ``at``; of repeated keys the last counts."""
    end = at
    for key in path:
        found = [(start, end) for name, start, end in _members(text, at) if name == key]
        if not found:
            return None
        at, end = found[-1]
    return at, end


def _elements(text: str, at: int, path: tuple[str, ...]) -> list[int]:
    """The starts of the elements of the array at ``path``; none if there is no array."""
    found = _find(text, at, path)
    if found is None or text[found[0]] != "[":
        return []
    return [start for _, start, _ in _members(text, found[0])]


def _name(text: str, at: int) -> list[str]:
    found = _find(text, at, ("name",))
    name = None if found is None else _decode(text, found[0])[0]
    return [] if name is None else [str(name)]


def _mask_document(text):
    if text is None:
        return None
    try:
        json.loads(text)
    except (ValueError, RecursionError):
        return text
    edits = []
    for act in _elements(text, _gap(text, 0).end(), ("properties", "activities")):
        for sub in _elements(text, act, ("typeProperties", "activities")):
            for column, path in MASKED_FIELDS.items():
                found = _find(text, sub, path)
                if found is not None:
                    name = "_".join([*_name(text, act), *_name(text, sub), column])
                    edits.append((*found, json.dumps("#{%s}#" % name, ensure_ascii=False)))
    for start, end, value in sorted(edits, reverse=True):
        text = text[:start] + value + text[end:]
    return text


def _mask_documents_series(texts: pd.Series) -> pd.Series:
    return texts.map(_mask_document)


def mask_activity_variables(repo_files: DataFrame) -> DataFrame:
    """Each pipeline with its nested activities' source and sink settings replaced by placeholders."""
    files = definition_files(repo_files, PIPELINE_PATH, "DataPipeline")
    masked = files.select(*KEYS, "text", pandas_udf(_mask_documents_series, "string")(F.col("text")).alias("new_text"))
    parsed_old = F.to_json(F.from_json(F.col("text"), "variant", STRICT_JSON_OPTIONS))
    parsed_new = F.to_json(F.from_json(F.col("new_text"), "variant", STRICT_JSON_OPTIONS))
    return masked.select(
        *KEYS,
        F.col("new_text").alias("content"),
        (~parsed_old.eqNullSafe(parsed_new)).alias("changed"),
    )


def _json_string_content(value: Column) -> Column:
    """``value`` escaped as the inside of a JSON string."""
    return F.regexp_replace(F.to_json(F.array(value)), r'^\["|"\]\z', "")


def parameter_name(activity: Column, subactivity: Column, column: str) -> Column:
    """The name of a nested activity's setting; a missing activity name is left out."""
    return F.concat_ws("_", activity, subactivity, F.lit(column))


def _placeholder(name: Column) -> Column:
    return F.concat(F.lit("#{"), name, F.lit("}#"))


def activity_values(values: DataFrame) -> DataFrame:
    """(keys, placeholder, value) for every non-null masked column; the last activity wins a repeated name."""
    cols = list(MASKED_FIELDS)
    long = values.select(
        *KEYS,
        "activity_index",
        "subactivity_index",
        F.explode(
            F.array(
                *[
                    F.struct(
                        _placeholder(parameter_name(F.col("activity_name"), F.col("subactivity_name"), c)).alias("placeholder"),
                        F.col(c).alias("value"),
                    )
                    for c in cols
                ]
            )
        ).alias("kv"),
    ).where(F.col("kv.value").isNotNull())
    return long.groupBy(*KEYS, F.col("kv.placeholder").alias("placeholder")).agg(
        F.max_by("kv.value", F.struct("activity_index", "subactivity_index")).alias("value")
    )


def fill_activity_variables(masked: DataFrame, values: DataFrame) -> DataFrame:
    """Masked pipelines with the source and sink values put back, JSON-escaped."""
    files = masked.select(*KEYS, F.col("content").alias("text"))
    steps = activity_values(values).withColumn("escaped", _json_string_content(F.col("value")))

    def step(acc: Column, p: Column) -> Column:
        return F.replace(acc, p["placeholder"], p["escaped"])

    folded = fold_per_file(files, steps, KEYS, "placeholder", ["placeholder", "escaped"], step)
    return text_result(folded, KEYS)


def _activities_of(text: Column) -> Column:
    """Per nested activity of a pipeline text: (activity name, subactivity name, masked fields), in index order."""
    doc = parse_document(text)
    acts = F.coalesce(F.try_variant_get(doc, "$.properties.activities", "array<variant>"), F.array().cast("array<variant>"))

    def subs(a: Column) -> Column:
        inner = F.coalesce(
            F.try_variant_get(a, "$.typeProperties.activities", "array<variant>"), F.array().cast("array<variant>")
        )
        return F.transform(
            inner,
            lambda s: F.struct(
                F.try_variant_get(a, "$.name", "string").alias("activity_name"),
                F.try_variant_get(s, "$.name", "string").alias("subactivity_name"),
                *[_text(s, path).alias(column) for column, path in MASKED_FIELDS.items()],
            ),
        )

    return F.flatten(F.transform(acts, subs))


def parameters_of(text: Column) -> Column:
    """Array of (position, name, value) of a pipeline text's non-null settings; activities count from 1."""

    def settings(r: Column, i: Column) -> Column:
        return F.array(
            *[
                F.struct(
                    (i + 1).alias("position"),
                    parameter_name(r["activity_name"], r["subactivity_name"], c).alias("name"),
                    r[c].alias("value"),
                )
                for c in MASKED_FIELDS
            ]
        )

    return F.filter(F.flatten(F.transform(_activities_of(text), settings)), lambda p: p["value"].isNotNull())


def fill_text(text: Column, values: Column) -> Column:
    """A masked pipeline text with ``values``, an array of (name, value), put in as JSON string content.

    Of repeated names the last one counts, so the fold runs from the last value to the first.
    """
    return F.aggregate(
        F.reverse(values), text, lambda acc, p: F.replace(acc, _placeholder(p["name"]), _json_string_content(p["value"]))
    )


def mask_text(text: Column) -> Column:
    """The pipeline text with its nested activities' source and sink settings replaced (Python, per document)."""
    return pandas_udf(_mask_documents_series, "string")(text)


ship_by_value(__name__)
