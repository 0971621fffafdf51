"""Notebook parameters in the parameters cell of ``notebook-content.py``: extract, mask, fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.text import quote_regex, quote_replacement
from tenantkit.operators.templating import definition_files, fold_per_file, item_dir_stem, text_result

NOTEBOOK_PATH = "notebook-content.py"
ITEM_TYPE = "Notebook"
KEYS = ["branch", "item_path"]

# The parameters cell: after the first marker line, up to the next cell marker or the end.
PARAMETERS_BLOCK = r"(?s)# PARAMETERS CELL \*+[ \t]*(?:\r\n|\n|\r)(.*?)(?=# METADATA|# CELL|# MARKDOWN|\z)"

# Assignment forms in extraction order: (pattern, parameter type, is a string form).
FORMS = [
    (r'(?U)(\w+)\s*=\s*"([^"]*)"', "string", True),
    (r'(?U)(\w+)\s*=\s*f"([^"]*)"', "string", True),
    (r"(?U)(\w+)\s*=\s*'([^']*)'", "string", True),
    (r"(?U)(\w+)\s*=\s*f'([^']*)'", "string", True),
    (r"(?U)(\w+)\s*=\s*(\d+(?:\.\d+)?)", "numeric", False),
    (r"(?U)(\w+)\s*=\s*(True|False)", "boolean", False),
]


def parameters_block(text: Column) -> Column:
    block = F.regexp_extract(text, PARAMETERS_BLOCK, 1)
    return F.regexp_replace(block, r"(?U)^\s+|\s+\z", "")


def _tag(kind: str):
    def tag(h: Column) -> Column:
        return F.struct(h["name"].alias("name"), h["value"].alias("value"), F.lit(kind).alias("parameter_type"))

    return tag


def parameters_of(text: Column) -> Column:
    """Array of (name, value, parameter_type) of a notebook's parameters cell, by form then position."""
    b = parameters_block(text)
    per_form = []
    for pattern, kind, is_string in FORMS:
        hits = F.arrays_zip(
            F.regexp_extract_all(b, F.lit(pattern), 1).alias("name"),
            F.regexp_extract_all(b, F.lit(pattern), 2).alias("value"),
        )
        hits = F.transform(hits, _tag(kind))
        if is_string:
            hits = F.filter(hits, lambda h: ~h["value"].rlike(r"\{.*\}"))
        per_form.append(hits)
    return F.concat(*per_form)


def extract_notebook_parameters(repo_files: DataFrame) -> DataFrame:
    """Name, value and type of every assignment in each notebook's parameters cell."""
    files = definition_files(repo_files, NOTEBOOK_PATH, ITEM_TYPE)
    rows = files.select(*KEYS, F.posexplode(parameters_of(F.col("text"))).alias("pos", "p"))
    return rows.select(
        *KEYS,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("p.name").alias("name"),
        F.col("p.value").alias("value"),
        F.col("p.parameter_type").alias("parameter_type"),
    )


def _assignment_patterns(name: Column, value: Column, kind: Column) -> list[Column]:
    """Literal assignment texts tried for a parameter, as regexes with token boundaries."""
    n = quote_regex(name)
    lead = F.lit(r"(?U)(?<!\w)")
    string_forms = [
        F.concat(lead, n, quote_regex(F.concat(F.lit(' = "'), value, F.lit('"')))),
        F.concat(lead, n, quote_regex(F.concat(F.lit(' = f"'), value, F.lit('"')))),
        F.concat(lead, n, quote_regex(F.concat(F.lit(" = '"), value, F.lit("'")))),
        F.concat(lead, n, quote_regex(F.concat(F.lit(" = f'"), value, F.lit("'")))),
    ]
    bare = F.concat(lead, n, quote_regex(F.concat(F.lit(" = "), value)), F.lit(r"(?!\w|\.\d)"))
    never = F.lit(r"(?!)")
    is_string = kind == "string"
    return [F.when(is_string, p).otherwise(never) for p in string_forms] + [F.when(is_string, never).otherwise(bare)]


def _placeholder_text(name: Column, stem: Column) -> Column:
    return F.concat(name, F.lit(' = "#{'), stem, F.lit("_"), name, F.lit('}#"'))


def _mask_step(stem: Column):
    def step(acc: Column, p: Column) -> Column:
        replacement = quote_replacement(_placeholder_text(p["name"], stem))
        expr = None
        for pattern in _assignment_patterns(p["name"], p["value"], p["parameter_type"]):
            hit = F.regexp_like(acc, pattern)
            rewritten = F.regexp_replace(acc, pattern, replacement)
            expr = F.when(hit, rewritten) if expr is None else expr.when(hit, rewritten)
        return expr.otherwise(acc)

    return step


def _fill_step(stem: Column):
    def step(acc: Column, p: Column) -> Column:
        restored = F.when(
            p["parameter_type"] == "string", F.concat(p["name"], F.lit(' = "'), p["value"], F.lit('"'))
        ).otherwise(F.concat(p["name"], F.lit(" = "), p["value"]))
        return F.replace(acc, _placeholder_text(p["name"], stem), restored)

    return step


def mask_text(text: Column, item_path: Column) -> Column:
    """The notebook text with its parameter values replaced by ``N = "#{<notebook>_N}#"``."""
    return F.aggregate(parameters_of(text), text, _mask_step(item_dir_stem(item_path, ITEM_TYPE)))


def fill_text(text: Column, values: Column, item_path: Column) -> Column:
    """A masked notebook with ``values``, an array of (name, value, parameter_type), restored."""
    return F.aggregate(values, text, _fill_step(item_dir_stem(item_path, ITEM_TYPE)))


def mask_notebook_parameters(repo_files: DataFrame) -> DataFrame:
    """Each notebook with its parameter values replaced by ``N = "#{<notebook>_N}#"``."""
    files = definition_files(repo_files, NOTEBOOK_PATH, ITEM_TYPE)
    return text_result(
        files.select(*KEYS, "text", mask_text(F.col("text"), F.col("item_path")).alias("new_text")), KEYS
    )


def fill_notebook_parameters(masked: DataFrame, values: DataFrame) -> DataFrame:
    """Masked notebooks with values restored: strings double-quoted, numbers and booleans bare."""
    files = masked.select(*KEYS, F.col("content").alias("text"))
    values = values.withColumn("stem", item_dir_stem(F.col("item_path"), ITEM_TYPE))

    def step(acc: Column, p: Column) -> Column:
        return _fill_step(p["stem"])(acc, p)

    folded = fold_per_file(files, values, KEYS, "position", ["name", "value", "parameter_type", "stem"], step)
    return text_result(folded, KEYS)
