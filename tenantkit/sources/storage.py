"""Access to shared storage beyond Spark's own readers and writers.

Checks on the driver go through Spark's Hadoop file-system client. Tasks that
write files of their own format use Arrow's file systems. Both work for
mounted folders, HDFS and object stores, unlike Python's ``os`` module.
"""

from __future__ import annotations

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from tenantkit.functions.shipping import ship_by_value

ship_by_value(__name__)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file that is not hidden (``_`` or ``.`` prefix)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def file_system(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The Arrow file system of a folder or folder URI, and the folder's path there."""
    if folder.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + folder[len("file:") :].strip("/")
    if "://" not in folder:
        return arrow_fs.LocalFileSystem(), folder.rstrip("/")
    return arrow_fs.FileSystem.from_uri(folder.rstrip("/"))
