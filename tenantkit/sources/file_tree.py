"""Definition file trees on shared storage: written by the tasks, listed and read by them.

A file is written under ``<root>/.writing`` and moved into place, so a repeated
task or a second run leaves the same bytes. Rows that the storage can't hold
beside the others are refused and returned, so that no file takes the place of
another and nothing lands outside the root.

Folders are listed level by level, each level by many tasks; dot-files and empty
files are kept, which Spark's ``binaryFile`` source skips.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.functions.paths import segments
from tenantkit.functions.shipping import ship_by_value
from tenantkit.session import require_checkpoint_dir
from tenantkit.sources.storage import file_system

WRITING = ".writing"
LONGEST_NAME = 255  # bytes of a file or folder name
LONGEST_PATH = 4095  # bytes of a whole path
FILES_PER_TASK = 1000  # files that a task reads, or folders that it lists
_READ_BYTES = 16 << 20  # contents that a task holds before it passes them on
_LISTED = 10_000  # names that a task holds before it passes them on


def _spread(files: DataFrame) -> DataFrame:
    """``files`` dealt to tasks by their number; by their size, Spark would leave most locations to one task."""
    return files.repartition(files.count() // FILES_PER_TASK + 1, "location")


def _write_files(files: DataFrame, root: str) -> None:
    """Write (location, content) rows."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = file_system(root)
        made = None  # files of one folder mostly follow each other
        for batch in batches:
            for location, content in zip(batch["location"], batch["content"], strict=True):
                unfinished, folder = f"{base}/{WRITING}/{uuid.uuid4().hex}", location.rpartition("/")[0]
                with storage.open_output_stream(unfinished) as out:
                    out.write(content)
                if folder != made:
                    storage.create_dir(f"{base}/{folder}", recursive=True)
                    made = folder
                storage.move(unfinished, f"{base}/{location}")
            yield pd.DataFrame({"written": [len(batch)]})

    files.select("location", "content").mapInPandas(write, "written long").write.format("noop").mode("overwrite").save()


def _unwritable(location: Column, root: str) -> Column:
    """True for locations outside the root, with an empty or dot segment, or too long to be names."""
    names = segments(location)
    odd_name = F.exists(names, lambda s: s.isin("", ".", "..") | (F.octet_length(s) > LONGEST_NAME))
    too_long = F.octet_length(location) + len(root.encode()) + 1 > LONGEST_PATH
    return F.coalesce(odd_name | too_long | F.contains(location, F.lit("\0")) | (names[0] == WRITING), F.lit(True))


def _clashes(files: DataFrame) -> DataFrame:
    """(location, kept_path): locations that several rows claim or that are a folder of another file.

    Of rows with one location, those with the smallest ``path`` are kept; a file in the place of a folder never is.
    """
    names = files.select("location", "path").withColumn("parts", segments(F.col("location")))
    above = F.transform(F.sequence(F.lit(1), F.size("parts") - 1), lambda k: F.array_join(F.slice("parts", 1, k), "/"))
    folders = names.where(F.size("parts") > 1).select(F.explode(above).alias("location")).distinct()
    claimed = names.groupBy("location").agg(F.min("path").alias("kept_path"), (F.min("path") < F.max("path")).alias("repeated"))
    marked = claimed.join(folders.withColumn("is_folder", F.lit(True)), "location", "left")
    return marked.where("repeated or is_folder").select("location", F.when(F.col("is_folder").isNull(), F.col("kept_path")).alias("kept_path"))


def write_located_files(files: DataFrame, root: str) -> DataFrame:
    """Write (location, path, content, ...) rows under ``root``, a folder or URI that all executors reach.

    Returns the refused rows, all but their content: those whose location leaves
    the root, has an empty, '.' or '..' segment or a name that is too long,
    those without content, and those that clash with another file.
    """
    storage, base = file_system(root)
    storage.create_dir(f"{base}/{WRITING}", recursive=True)
    unwritable = _unwritable(F.col("location"), base) | F.col("content").isNull()
    writable, refused = files.where(~unwritable), files.where(unwritable).drop("content")
    clashes = _clashes(writable)
    if not clashes.isEmpty():  # rare, so contents are hardly ever shuffled
        lost = F.col("clash.location").isNotNull() & ~F.coalesce(F.col("path") == F.col("clash.kept_path"), F.lit(False))
        marked = writable.join(clashes.select("location", F.struct("location", "kept_path").alias("clash")), "location", "left").select(*writable.columns, lost.alias("_lost"))
        writable, clashing = marked.where("not _lost").drop("_lost"), marked.where("_lost").drop("_lost", "content")
        refused = refused.unionByName(clashing)
    _write_files(writable, root)
    return refused


def write_file_tree(files: DataFrame, root: str) -> DataFrame:
    """Write (item_path, path, content) rows to ``<root>/<item_path>/<path>``; returns item_path and path of the refused rows."""
    located = files.select("item_path", "path", F.concat("item_path", F.lit("/"), "path").alias("location"), "content")
    return write_located_files(located, root).select("item_path", "path")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """The location below ``root`` of every file there. Each level of folders is listed by many tasks."""
    require_checkpoint_dir(spark)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = file_system(root)
        for batch in batches:
            found = []
            for at, folder in enumerate(batch["location"], 1):
                entries = storage.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                found += [(e.path[len(base) + 1 :], e.type == fs.FileType.Directory) for e in entries]
                if at == len(batch) or len(found) > _LISTED:
                    yield pd.DataFrame([f for f in found if f != (WRITING, True)], columns=["location", "is_folder"])
                    found = []

    folders, files = spark.range(1).select(F.lit("").alias("location")), []
    while not folders.isEmpty():
        level = _spread(folders).mapInPandas(look, "location string, is_folder boolean").checkpoint()
        files.append(level.where("not is_folder").select("location"))
        folders = level.where("is_folder").select("location")
    out = files[0]
    for more in files[1:]:
        out = out.union(more)
    return out


def read_located_files(files: DataFrame, root: str) -> DataFrame:
    """``files`` with the ``content`` of the file at each ``location`` below ``root``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, base = file_system(root)
        for batch in batches:
            first, contents, size = 0, [], 0
            for at, location in enumerate(batch["location"], 1):
                with storage.open_input_stream(f"{base}/{location}") as source:
                    contents.append(source.read())
                size += len(contents[-1])
                if at == len(batch) or size > _READ_BYTES:
                    yield batch.iloc[first:at].assign(content=contents)
                    first, contents, size = at, [], 0

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return _spread(files).mapInPandas(read, f"{fields}, content binary")


def split_location(location: Column, types: list[str]) -> Column:
    """item_path and path of a location: parted after the first folder that is named like an item of one of ``types``.

    Without such a folder item_path is null and path the whole location.
    """
    pattern = rf"(?s)\A((?:[^/]*/)*?[^/]*\.(?:{'|'.join(types)}))/(.*)\z"
    item = F.nullif(F.regexp_extract(location, pattern, 1), F.lit(""))
    return F.struct(item.alias("item_path"), F.when(item.isNull(), location).otherwise(F.regexp_extract(location, pattern, 2)).alias("path"))


def read_file_tree(spark: SparkSession, root: str, types: list[str]) -> DataFrame:
    """Every file of every ``*.<Type>`` item directory under ``root`` as (item_path, path, content)."""
    placed = list_files(spark, root).select("location", split_location(F.col("location"), types).alias("at")).select("location", "at.*")
    return read_located_files(placed.where("item_path is not null"), root).select("item_path", "path", "content")


def _branch_folder(branch: Column) -> Column:
    return F.concat(F.lit("branch="), F.url_encode(branch))


def read_definition_tree(repo_files: DataFrame, root: str, types: list[str]) -> DataFrame:
    """Write repository trees below ``root``, one for each branch, and read them back with nothing lost or renamed.

    Returns branch, location, item_path, path, content and status ('read') of
    every file found, and the refused rows with status 'refused' and no content.
    A branch's folder has its name in URL encoding, so slashes in it make no folders.
    """
    location = F.concat("item_path", F.lit("/"), "path")
    # A leading '.' or empty segment must be judged in the branch's own tree, so only whole locations are put below it.
    tree = F.when(~location.startswith("/"), F.concat(_branch_folder(F.col("branch")), F.lit("/"), location))
    rows = repo_files.select("branch", location.alias("own_location"), tree.alias("location"), F.col("item_path").alias("path"), "content")
    refused = write_located_files(rows, root).select("branch", F.col("own_location").alias("location"), F.lit(None).cast("binary").alias("content"), F.lit("refused").alias("status"))
    found = read_located_files(list_files(repo_files.sparkSession, root), root)
    branch = F.url_decode(F.regexp_extract("location", r"\Abranch=([^/]*)/", 1))
    read = found.select(branch.alias("branch"), F.regexp_replace("location", r"\A[^/]*/", "").alias("location"), "content", F.lit("read").alias("status"))
    every = read.unionByName(refused).withColumn("at", split_location(F.col("location"), types))
    return every.select("branch", "location", "at.item_path", "at.path", "content", "status")


ship_by_value(__name__)
