"""Repository-wide templating: parameter inventory, masking and filling of whole trees.

Each definition kind has its own file and rules (see :mod:`models`,
:mod:`notebooks`, :mod:`pipelines`, :mod:`dataflows`); this module dispatches
every repository file to the rule of its item type and path and leaves all
other files untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.text import utf8_or_null
from tenantkit.operators import dataflows, models, notebooks, pipelines

FILE_KEYS = ["branch", "item_path", "path"]

# The environment that each branch is released to; other branches have none.
BRANCH_ENVIRONMENTS = {"main": "PRD", "master": "PRD", "staging": "STG", "dev": "DEV", "develop": "DEV"}

PLACEHOLDER = r"#\{[^{}]+\}#"

# Stands for "#{" in inserted values while a file is filled, so that they aren't filled themselves. U+FDD0
# is a character that Unicode reserves for such use within a program.
_GUARD = "#\ufdd0{"


def parameter_inventory(repo_files: DataFrame) -> DataFrame:
    """Every environment-specific value of the repositories under its placeholder name, in one pass over the files."""
    files = repo_files.select("branch", "item_path", _kind().alias("kind"), "content").where(F.col("kind").isNotNull())
    text, kind = utf8_or_null(F.col("content")), F.col("kind")

    def rows(found: Column, positioned: bool = True, typed: bool = False) -> Column:
        return F.transform(
            found,
            lambda p, i: F.struct(
                (p["position"] if positioned else i + 1).cast("int").alias("position"),
                p["name"].alias("name"),
                p["value"].alias("value"),
                (p["parameter_type"] if typed else F.lit(None).cast("string")).alias("parameter_type"),
            ),
        )

    found = (
        F.when(kind == "model", rows(models.parameters_of(text), positioned=False))
        .when(kind == "notebook", rows(notebooks.parameters_of(text), positioned=False, typed=True))
        .when(kind == "activity", rows(pipelines.parameters_of(text)))
        .when(kind == "dataflow", rows(dataflows.parameters_of(text)))
    )
    return files.select("branch", "item_path", "kind", F.explode(found).alias("p")).select(
        "branch", "item_path", "kind", "p.position", "p.name", "p.value", "p.parameter_type"
    )


def _kind_conditions() -> dict[str, Column]:
    item = F.col("item_path")
    path = F.col("path")
    return {
        "model": (path == models.EXPRESSIONS_PATH) & item.endswith("." + models.ITEM_TYPE),
        "notebook": (path == notebooks.NOTEBOOK_PATH) & item.endswith("." + notebooks.ITEM_TYPE),
        "activity": (path == pipelines.PIPELINE_PATH) & item.endswith(".DataPipeline"),
        "dataflow": (path == dataflows.MASHUP_PATH) & item.endswith("." + dataflows.ITEM_TYPE),
    }


def _kind() -> Column:
    """The kind of a definition file that holds parameters; null for all other files."""
    return F.coalesce(*[F.when(condition, F.lit(name)) for name, condition in _kind_conditions().items()])


def _with_new_text(files: DataFrame, new_text: Column, keys: Sequence[str] = FILE_KEYS) -> DataFrame:
    """Content from the rewritten text where there is one; ``changed`` when the bytes differ.

    The rewritten text is its own column, so later steps (and a second pass
    over the output) refer to it instead of repeating its expression.
    """
    staged = files.select(*keys, "content", new_text.alias("__new_text"))
    new_content = F.when(F.col("__new_text").isNotNull(), F.encode(F.col("__new_text"), "UTF-8")).otherwise(
        F.col("content")
    )
    out = staged.select(*keys, "content", new_content.alias("__new_content"))
    return out.select(
        *keys,
        F.col("__new_content").alias("content"),
        (F.col("__new_content") != F.col("content")).alias("changed"),
    )


def mask_repository_parameters(repo_files: DataFrame, keys: Sequence[str] = FILE_KEYS) -> DataFrame:
    """Every repository file, with model, notebook, pipeline and dataflow values replaced by placeholders.

    One pass over the files: each file's parameters come from its own text,
    so the whole tree is masked by a single projection, without a shuffle.
    Only pipeline documents reach the Python helper. ``keys`` are the columns
    returned besides content and changed; item_path and path are among them.
    """
    kind = _kind_conditions()
    files = repo_files.select(*keys, "content", utf8_or_null(F.col("content")).alias("__text"))
    text = F.col("__text")
    pipeline_text = pipelines.mask_text(F.when(kind["activity"], text))
    new_text = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(kind["model"], models.mask_text(text))
        .when(kind["notebook"], notebooks.mask_text(text, F.col("item_path")))
        .when(kind["activity"], pipeline_text)
        .when(kind["dataflow"], dataflows.mask_text(text, F.col("item_path")))
    )
    return _with_new_text(files, new_text, keys)


def _fill_files(files: DataFrame, values: DataFrame, scope: str) -> DataFrame:
    """``files`` with ``values`` put in place of their placeholders, as ``__filled`` (null where nothing applies).

    ``values`` has (``scope``, item_path, kind, position, name, value,
    parameter_type). Only files that can hold parameters are joined.
    """
    per_file = values.where(F.col("value").isNotNull()).groupBy(scope, "item_path", "kind").agg(
        F.sort_array(
            F.collect_list(F.struct("position", "name", F.replace("value", F.lit("#{"), F.lit(_GUARD)).alias("value"), "parameter_type"))
        ).alias("__values")
    )
    files = files.withColumn("kind", _kind())
    text, given, item = F.col("__text"), F.col("__values"), F.col("item_path")
    kind = F.when(text.isNotNull() & given.isNotNull(), F.col("kind"))
    filled = (
        F.when(kind == "model", models.fill_text(text, given))
        .when(kind == "notebook", notebooks.fill_text(text, given, item))
        .when(kind == "activity", pipelines.fill_text(text, given))
        .when(kind == "dataflow", dataflows.fill_text(text, given, item))
    )
    covered = files.where(F.col("kind").isNotNull()).withColumn("__text", utf8_or_null(F.col("content")))
    covered = covered.join(per_file, [scope, "item_path", "kind"], "left")
    done = covered.select(*files.columns, F.replace(filled, F.lit(_GUARD), F.lit("#{")).alias("__filled"))
    return done.unionByName(files.where(F.col("kind").isNull()).withColumn("__filled", F.lit(None).cast("string")))


def fill_repository_parameters(templated: DataFrame, values: DataFrame) -> DataFrame:
    """Every file of a templated tree with the supplied values put in place of its placeholders.

    ``values`` has the columns of :func:`parameter_inventory`: either the
    inventory of the tree that was masked, or another environment's values
    under the same names. Placeholders without a value stay.
    """
    files = templated.select(*FILE_KEYS, "content")
    return _with_new_text(_fill_files(files, values, "branch"), F.col("__filled"))


def release_repository(repo_files: DataFrame, environment_values: DataFrame, environments: dict[str, str] = BRANCH_ENVIRONMENTS) -> DataFrame:
    """Every repository file, filled with the values of the environment that its branch is released to.

    ``environment_values`` has (ord, environment, item_path, kind, name, value,
    parameter_type). Of a name supplied twice the greatest ord counts, also
    when its value is null, which leaves the placeholder. ``unfilled`` counts
    the distinct placeholders that a definition file still holds.
    """
    latest = environment_values.groupBy("environment", "item_path", "kind", "name").agg(
        F.max_by(F.struct("value", "parameter_type"), "ord").alias("v"), F.max("ord").alias("position")
    )
    values = latest.select(
        "environment", "item_path", "kind", "position", "name", "v.value",
        F.coalesce("v.parameter_type", F.lit("string")).alias("parameter_type"),
    )
    environment = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("branch") == b, F.lit(e)) for b, e in environments.items()])
    filled = _fill_files(repo_files.select(*FILE_KEYS, environment.alias("environment"), "content"), values, "environment")
    content = F.coalesce(F.encode("__filled", "UTF-8"), F.col("content"))
    released = filled.select(*FILE_KEYS, "environment", "kind", "content", content.alias("new_content"))
    return released.select(
        *FILE_KEYS,
        "environment",
        F.col("new_content").alias("content"),
        (F.col("new_content") != F.col("content")).alias("changed"),
        F.when(F.col("kind").isNotNull(), F.coalesce(F.size(placeholders_left(F.col("new_content"))), F.lit(0)))
        .otherwise(0)
        .alias("unfilled"),
    )


def placeholders_left(content: Column) -> Column:
    """The distinct placeholders in a file's bytes; null if they aren't UTF-8."""
    return F.array_distinct(F.regexp_extract_all(utf8_or_null(content), F.lit(PLACEHOLDER), F.lit(0)))


def unfilled_placeholders(released: DataFrame) -> DataFrame:
    """Every placeholder that :func:`release_repository` left without a value, with its file."""
    left = released.where("unfilled > 0")
    return left.select(*FILE_KEYS, "environment", F.explode(placeholders_left(F.col("content"))).alias("placeholder"))
