"""Lenient reading of JSON definition files.

Definition files written by hand or by other tools carry a byte-order mark,
comments, single-quoted strings or bare keys. Those relaxations are accepted;
anything else (trailing commas, cut text, invalid UTF-8) makes a file
unreadable, and it is flagged rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.json_layout import json_layout
from tenantkit.functions.text import utf8_or_null
from tenantkit.sources.file_tree import read_located_files, write_located_files
from tenantkit.sources.staging import stage

# Parser relaxations accepted for definition files.
LENIENT_JSON_OPTIONS = {
    "allowComments": "true",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

JSON_FILE_SUFFIXES = (".json", ".pbir", ".pbism")


STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def parse_document(text: Column, options: dict[str, str] = STRICT_JSON_OPTIONS) -> Column:
    """Parse text that is one whole JSON document into a VARIANT; null when it isn't.

    The parser stops after the first document. So the text must also be the one
    element of an array and the value of an object, else something follows it.
    """

    def parse(before: str, after: str) -> Column:
        return F.from_json(F.concat(F.lit(before), text, F.lit(after)), "variant", options)

    elements = F.try_variant_get(parse("[", "\n]"), "$", "array<variant>")
    alone = (F.size(elements) == 1) & parse('{"v":', "\n}").isNotNull()
    return F.when(alone, F.from_json(text, "variant", options))


def parse_lenient(text: Column) -> Column:
    """``parse_document`` with the relaxations accepted for definition files."""
    return parse_document(F.regexp_replace(text, "^\ufeff", ""), LENIENT_JSON_OPTIONS)


def parse_lenient_bytes(content: Column) -> Column:
    return parse_lenient(utf8_or_null(content))


def is_json_file(path: Column) -> Column:
    cond = path == ".platform"
    for suffix in JSON_FILE_SUFFIXES:
        cond = cond | path.endswith(suffix)
    return cond


def read_json_documents(repo_files: DataFrame, indent: int | None = None) -> DataFrame:
    """Every JSON definition file, parsed leniently; unreadable files have ok false.

    ``document`` is the file's JSON text in one layout: on a single line, or with
    ``indent`` blanks a level. Numbers, the order of members and non-ASCII text
    are as in the file. Files whose objects repeat a name count as unreadable.
    """
    text = utf8_or_null(F.col("content"))
    parsed = repo_files.where(is_json_file(F.col("path"))).select("branch", "item_path", "path", text.alias("text"), parse_lenient(text).isNotNull().alias("ok"))
    return parsed.select("branch", "item_path", "path", "ok", json_layout(F.when(F.col("ok"), F.col("text")), indent).alias("document"))


def _file_name(segment: Column) -> Column:
    """A path segment as a name that storage takes literally."""
    return F.when(segment == "", F.lit("%")).when(segment.isin(".", ".."), F.replace(segment, F.lit("."), F.lit("%2E"))).otherwise(segment)


def write_json_documents(documents: DataFrame, root: str) -> DataFrame:
    """Write every readable document to a file of its own below ``root`` and read the files back.

    ``documents`` has the columns of ``read_json_documents``. Returns branch,
    item_path, path and text, the whole content of the file. Files lie at
    ``<branch>/<item_path>/<path>``; branch, and segments that storage has a
    meaning of its own for, are written in URL encoding.
    """
    parts = F.concat(F.array(F.url_encode("branch")), F.split("item_path", "/"), F.array(F.lit("+")), F.split("path", "/"))
    keys = ["branch", "item_path", "path"]
    files = documents.where("ok").select(*keys, F.array_join(F.transform(parts, _file_name), "/").alias("location"), F.encode("document", "UTF-8").alias("content"))
    files = stage(files, "documents")  # else each use below would lay out all documents again
    refused = write_located_files(files, root)
    if not refused.isEmpty():
        raise ValueError(f"names that the storage can't hold, such as {refused.first().location}")
    return read_located_files(files.drop("content"), root).select(*keys, F.decode("content", "UTF-8").alias("text"))


def json_document_files(
    records: DataFrame, item_path: Column, path: Column, columns: list[str], pretty: bool = False
) -> DataFrame:
    """Records as JSON files (item_path, path, content) ready for the file-tree writer.

    Nulls are written as JSON null and non-ASCII text is kept as is; with
    ``pretty`` the documents are indented, else each is one line.
    """
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    doc = F.to_json(F.struct(*[F.col(c) for c in columns]), options)
    return records.select(item_path.alias("item_path"), path.alias("path"), F.encode(doc, "UTF-8").alias("content"))
