"""Shared pieces of definition templating: picking files, ordered replacement folds.

Masking turns environment-specific values into ``#{name}#`` placeholders and
filling puts values back. Both are ordered folds over a file's parameter
list: each step sees the previous step's text. The fold runs inside Spark as
``aggregate`` over a per-file array, so there is no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.text import utf8_or_null


def definition_files(repo_files: DataFrame, path: str, item_type: str) -> DataFrame:
    """Valid UTF-8 files at ``path`` inside ``*.<item_type>`` item directories, with ``text``."""
    return (
        repo_files.where((F.col("path") == path) & F.col("item_path").endswith("." + item_type))
        .withColumn("text", utf8_or_null(F.col("content")))
        .where(F.col("text").isNotNull())
    )


def item_dir_stem(item_path: Column, item_type: str) -> Column:
    """The item directory name without its ``.<item_type>`` suffix."""
    return F.regexp_extract(item_path, r"([^/]*)\." + item_type + r"\z", 1)


def fold_per_file(
    files: DataFrame,
    steps: DataFrame,
    keys: Sequence[str],
    order: str,
    step_fields: Sequence[str],
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``step(text, s)`` for each row ``s`` of ``steps`` of a file, in ``order``.

    ``files`` has ``keys`` and ``text``; ``steps`` has ``keys``, ``order`` and
    ``step_fields``. Returns ``keys``, ``text`` (input) and ``new_text``.
    """
    grouped = steps.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("__o"), *[F.col(f) for f in step_fields]))).alias(
            "__steps"
        )
    )
    joined = files.join(grouped, list(keys), "left")
    new_text = F.when(
        F.col("__steps").isNull(), F.col("text")
    ).otherwise(F.aggregate("__steps", F.col("text"), lambda acc, s: step(acc, s)))
    return joined.select(*keys, "text", new_text.alias("new_text"))


def first_change(acc: Column, candidates: Sequence[Column]) -> Column:
    """The first candidate text that differs from ``acc``, else ``acc``."""
    expr = None
    for cand in candidates:
        expr = F.when(cand != acc, cand) if expr is None else expr.when(cand != acc, cand)
    return expr.otherwise(acc)


def text_result(folded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of (keys, content, changed) from a fold's output."""
    return folded.select(
        *keys,
        F.col("new_text").alias("content"),
        (F.col("new_text") != F.col("text")).alias("changed"),
    )
