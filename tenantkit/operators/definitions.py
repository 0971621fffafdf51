"""Definition files: pack for upload, unpack for export, manifests, rule-based rewrites, drift.

A definition is a list of parts ``{path, payload (base64), payloadType}``; the
working form is one row per file with binary ``content``. Packing sorts parts
by path (code point order, which is also UTF-8 byte order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.functions.encoding import from_base64, is_base64, to_base64
from tenantkit.functions.paths import matches_any_glob, unsafe_path

# Files the service keeps per user or as caches, never uploaded by default.
DEFAULT_EXCLUDE_PATTERNS = (
    "*/.pbi/localSettings.json",
    "*/.pbi/cache.abf",
    ".pbi/localSettings.json",
    ".pbi/cache.abf",
)

ZERO_ID = "00000000-0000-0000-0000-000000000000"


def kept_files(
    repo_files: DataFrame,
    exclude_paths: Sequence[str] = (),
    exclude_patterns: Sequence[str] = DEFAULT_EXCLUDE_PATTERNS,
) -> DataFrame:
    """Repository files minus exact excluded paths and whole-path glob matches."""
    cond = F.lit(True)
    if exclude_paths:
        cond = cond & ~F.col("path").isin(list(exclude_paths))
    if exclude_patterns:
        cond = cond & ~matches_any_glob(F.col("path"), list(exclude_patterns))
    return repo_files.where(cond)


def pack_definitions(
    repo_files: DataFrame,
    exclude_paths: Sequence[str] = (),
    exclude_patterns: Sequence[str] = DEFAULT_EXCLUDE_PATTERNS,
) -> DataFrame:
    """Upload parts of every repository item, one row per kept file, in path order."""
    files = kept_files(repo_files, exclude_paths, exclude_patterns)
    w = Window.partitionBy("branch", "item_path").orderBy("path")
    return files.select(
        "branch",
        "item_path",
        (F.row_number().over(w) - 1).cast("int").alias("part_index"),
        "path",
        to_base64(F.col("content")).alias("payload"),
        F.lit("InlineBase64").alias("payloadType"),
    )


def parts_array(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect packed rows into one path-ordered ``parts`` array per key."""
    return packed.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("part_index", "path", "payload", "payloadType"))),
            lambda p: F.struct(p["path"].alias("path"), p["payload"].alias("payload"), p["payloadType"].alias("payloadType")),
        ).alias("parts")
    )


def first_parts(parts: Column) -> Column:
    """A definition's parts without those whose path an earlier part has."""
    paths = F.transform(parts, lambda p: F.struct(p["path"].alias("path")))
    return F.filter(parts, lambda p, i: F.array_position(paths, F.struct(p["path"].alias("path"))) == i + 1)


def unpack_definitions(items: DataFrame, definitions: DataFrame) -> DataFrame:
    """One row per part of each item's stored definition, decoded.

    ``items`` has ``item_id``, ``workspaceId`` and ``item_path``; ``definitions``
    is the distinct stored definitions (``id``, ``parts``). Items without a
    definition or with no parts give one row with status 'no_definition'. A
    repeated part path keeps the first. Unsafe paths are 'rejected_path', bad
    payloads 'bad_payload'; content is set only for 'written' rows.
    """
    stored = definitions.select(F.col("id").alias("item_id"), first_parts(F.col("parts")).alias("parts"))
    rows = items.join(stored, "item_id", "left").select(
        "item_id",
        "workspaceId",
        "item_path",
        F.coalesce(F.size("parts") > 0, F.lit(False)).alias("has_parts"),
        F.explode_outer("parts").alias("part"),
    )
    path, payload = F.col("part.path"), F.col("part.payload")
    status = (
        F.when(~F.col("has_parts"), F.lit("no_definition"))
        .when(path.isNull() | unsafe_path(path), F.lit("rejected_path"))
        .when(payload.isNull() | ~is_base64(payload), F.lit("bad_payload"))
        .otherwise(F.lit("written"))
    )
    return rows.select(
        "item_id",
        "workspaceId",
        "item_path",
        path.alias("path"),
        F.when(status == "written", from_base64(payload)).alias("content"),
        status.alias("status"),
    )


def render_manifests(artifacts: DataFrame, schema_url: str) -> DataFrame:
    """The ``.platform`` manifest of every exportable item, as JSON text."""
    doc = F.struct(
        F.lit(schema_url).alias("$schema"),
        F.struct(
            F.col("type").alias("type"),
            F.col("displayName").alias("displayName"),
            F.coalesce(F.col("description"), F.lit("")).alias("description"),
        ).alias("metadata"),
        F.struct(F.lit("2.0").alias("version"), F.lit(ZERO_ID).alias("logicalId")).alias("config"),
    )
    items = artifacts.where(F.col("type") != "SQLEndpoint").select("id", "type", "displayName", "description")
    return items.dropDuplicates(["id"]).select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def find_and_replace(repo_files: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Apply ordered (path regex, find regex, replacement) rules to every valid UTF-8 file.

    Each rule sees the previous rule's output and applies when its path regex
    matches somewhere in ``<item_path>/<path>``; ``$n`` in a replacement
    inserts group ``n``. Patterns use Java regular expression syntax. Files
    that are not valid UTF-8 pass unchanged.
    """
    full = F.concat(F.col("item_path"), F.lit("/"), F.col("path"))
    valid = F.is_valid_utf8(F.col("content"))
    text = F.decode(F.col("content"), "UTF-8")
    for path_regex, find, replacement in rules:
        text = F.when(full.rlike(path_regex), F.regexp_replace(text, F.lit(find), F.lit(replacement))).otherwise(text)
    new_content = F.when(valid, F.encode(text, "UTF-8")).otherwise(F.col("content"))
    out = repo_files.select("branch", "item_path", "path", "content", new_content.alias("new_content"))
    return out.select(
        "branch",
        "item_path",
        "path",
        F.col("new_content").alias("content"),
        (F.col("new_content") != F.col("content")).alias("changed"),
    )


def definition_drift(pairs: DataFrame, repo_parts: DataFrame, service_parts: DataFrame) -> DataFrame:
    """Which files of each deployed item were added, removed or changed against the service.

    ``pairs`` has (branch, item_path, item_id); ``repo_parts`` (branch,
    item_path, path, content); ``service_parts`` (item_id, path, content,
    ok) where ``ok`` is false for a payload that did not decode, which counts
    as changed. Contents are compared by their SHA-256, so only that is shuffled.
    """
    repo = pairs.join(repo_parts.select("branch", "item_path", "path", F.sha2("content", 256).alias("repo_hash")), ["branch", "item_path"])
    stored = service_parts.select("item_id", "path", F.sha2("content", 256).alias("stored_hash"), "ok")
    service = pairs.join(stored.dropDuplicates(["item_id", "path"]), "item_id")
    both = repo.join(service, ["branch", "item_path", "item_id", "path"], "full_outer")
    state = (
        F.when(~F.col("ok"), F.lit("changed"))
        .when(F.col("ok").isNull(), F.lit("repo_only"))
        .when(F.col("repo_hash").isNull(), F.lit("service_only"))
        .when(F.col("repo_hash") == F.col("stored_hash"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("branch", "item_path", "item_id", "path", state.alias("state"))
