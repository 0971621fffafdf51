"""Semantic model parameters in ``definition/expressions.tmdl``: extract, mask, fill.

A file's parameters depend only on its own text, so they are computed per
row as an array column and masking folds over that array with ``aggregate``:
no shuffle, no join. Patterns are Java regular expressions; ``(?U)`` makes
``\\w`` and ``\\s`` Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.text import quote_regex, quote_replacement
from tenantkit.operators.templating import definition_files, first_change, fold_per_file, text_result

EXPRESSIONS_PATH = "definition/expressions.tmdl"
ITEM_TYPE = "SemanticModel"
KEYS = ["branch", "item_path"]

# Parameter definitions, in the order their hits overwrite each other.
QUOTED_EXPRESSION = r'(?U)expression\s+(\w+)\s*=\s*"([^"]*)"'
CALL_EXPRESSION = r"(?U)expression\s+(\w+)\s*=\s*(#\w+\s*\([^)]*\))"
SQL_DATABASE = r'(?U)Sql\.Database\s*\(\s*"([^"]+)"\s*,\s*"([^"]+)"\s*\)'


def _is_placeholder(value: Column) -> Column:
    return value.startswith("#{") & value.endswith("}#")


def parameters_of(text: Column) -> Column:
    """Array of (name, value) of a model expressions text, in the order names first appear.

    Three passes (quoted expressions, call expressions, ``Sql.Database``
    arguments); a later hit of a name overwrites its value; values that are
    already placeholders are skipped.
    """

    def hits(pattern: str) -> Column:
        return F.arrays_zip(
            F.regexp_extract_all(text, F.lit(pattern), 1).alias("name"),
            F.regexp_extract_all(text, F.lit(pattern), 2).alias("value"),
        )

    db = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(SQL_DATABASE), 1).alias("a"),
        F.regexp_extract_all(text, F.lit(SQL_DATABASE), 2).alias("b"),
    )
    db_hits = F.flatten(
        F.transform(
            db,
            lambda x: F.array(
                F.struct(F.lit("ServerEndpoint").alias("name"), x["a"].alias("value")),
                F.struct(F.lit("DatabaseId").alias("name"), x["b"].alias("value")),
            ),
        )
    )
    kept = F.filter(F.concat(hits(QUOTED_EXPRESSION), hits(CALL_EXPRESSION), db_hits), lambda h: ~_is_placeholder(h["value"]))
    names = F.array_distinct(F.transform(kept, lambda h: h["name"]))
    return F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"), F.element_at(F.filter(kept, lambda h: h["name"] == n), -1)["value"].alias("value")
        ),
    )


def extract_model_parameters(repo_files: DataFrame) -> DataFrame:
    """Name and final value of every parameter of each model's expressions file."""
    files = definition_files(repo_files, EXPRESSIONS_PATH, ITEM_TYPE)
    rows = files.select(*KEYS, F.posexplode(parameters_of(F.col("text"))).alias("pos", "p"))
    return rows.select(*KEYS, (F.col("pos") + 1).cast("int").alias("position"), "p.name", "p.value")


def _contexts(name: Column, find: Column) -> list[Column]:
    """The six context patterns of a parameter, in trial order.

    Each pattern has groups 1 and 2 around the literal ``find``; a match is
    rewritten as ``$1<new>$2``.
    """
    n = quote_regex(name)
    v = quote_regex(find)
    pre = F.lit(r"(?iU)")
    return [
        F.concat(pre, F.lit(r"(expression\s*"), n, F.lit(r'\s*=\s*")'), v, F.lit(r'(")')),
        F.concat(pre, F.lit(r'(Sql\.Database\s*\(\s*")'), v, F.lit(r'("\s*,)')),
        F.concat(pre, F.lit(r'(Sql\.Database\s*\(\s*"[^"]*"\s*,\s*")'), v, F.lit(r'(")')),
        F.concat(pre, F.lit("("), n, F.lit(r'\s*=\s*")'), v, F.lit(r'(")')),
        F.concat(pre, F.lit("("), n, F.lit(r"\s*=\s*')"), v, F.lit(r"(')")),
        F.concat(pre, F.lit(r"(expression\s*"), n, F.lit(r"\s*=\s*)"), v, F.lit("()")),
    ]


def _rewrite(acc: Column, name: Column, find: Column, new: Column) -> Column:
    replacement = F.concat(F.lit("$1"), quote_replacement(new), F.lit("$2"))
    candidates = [F.regexp_replace(acc, pattern, replacement) for pattern in _contexts(name, find)]
    return first_change(acc, candidates)


def _token(name: Column) -> Column:
    return F.concat(F.lit("#{"), name, F.lit("}#"))


def mask_step(acc: Column, p: Column) -> Column:
    """Replace one parameter's value with its placeholder in the first context that matches."""
    return _rewrite(acc, p["name"], p["value"], _token(p["name"]))


def fill_step(acc: Column, p: Column) -> Column:
    """Put one parameter's value back in place of its placeholder, in the first matching context."""
    return _rewrite(acc, p["name"], _token(p["name"]), p["value"])


def mask_text(text: Column) -> Column:
    """The expressions text with every extracted parameter value replaced by ``#{Name}#``."""
    return F.aggregate(parameters_of(text), text, mask_step)


def fill_text(text: Column, values: Column) -> Column:
    """A masked text with ``values``, an array of (name, value), put back in place of their placeholders."""
    return F.aggregate(values, text, fill_step)


def mask_model_parameters(repo_files: DataFrame) -> DataFrame:
    """Each model expressions file with its parameter values replaced by ``#{Name}#``."""
    files = definition_files(repo_files, EXPRESSIONS_PATH, ITEM_TYPE)
    return text_result(files.select(*KEYS, "text", mask_text(F.col("text")).alias("new_text")), KEYS)


def fill_model_parameters(masked: DataFrame, values: DataFrame) -> DataFrame:
    """Masked expressions files with supplied values put back in place of ``#{Name}#``.

    ``masked`` has (branch, item_path, content string); ``values`` has
    (branch, item_path, position, name, value).
    """
    files = masked.select(*KEYS, F.col("content").alias("text"))
    folded = fold_per_file(files, values, KEYS, "position", ["name", "value"], fill_step)
    return text_result(folded, KEYS)
