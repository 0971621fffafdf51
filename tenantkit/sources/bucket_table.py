"""A keyed table on shared storage of which an update rewrites only the parts it touches.

Rows lie in buckets by a hash of their key, each bucket in a folder of its own.
An update writes new folders for the buckets of its rows, and last of all a
small version file that says which folder holds which bucket. Readers take the
newest version file, so a stop at any point leaves the table as it was. Folders
and version files that no longer count are left in place; ``unused_folders``
names them for whoever cleans the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantkit.session import keep_unions_whole
from tenantkit.sources import storage


class BucketTable:
    """``schema`` is a DDL string; ``keys`` decide the bucket. The number of buckets is fixed by the first update."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], buckets: int = 64) -> None:
        keep_unions_whole(spark)
        self._spark, self._root, self._schema, self._keys = spark, root.rstrip("/"), schema, list(keys)
        self._files, self._base = storage.file_system(self._root)
        self._new = {"number": 0, "batch": -1, "buckets": buckets, "folders": {}}

    def _version(self) -> dict:
        selector = fs.FileSelector(f"{self._base}/versions", allow_not_found=True)
        names = [e.base_name for e in self._files.get_file_info(selector) if e.base_name.endswith(".json")]
        if not names:
            return self._new
        with self._files.open_input_stream(f"{self._base}/versions/{max(names)}") as source:
            return json.loads(source.read())

    def last_batch(self) -> int:
        """The number given with the last update; -1 before the first one."""
        return self._version()["batch"]

    def _bucket(self, version: dict) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(version["buckets"])).cast("int")

    def _read(self, version: dict, buckets: Sequence[str]) -> DataFrame:
        paths = [f"{self._root}/{version['folders'][b]}/bucket={b}" for b in buckets if b in version["folders"]]
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(self) -> DataFrame:
        version = self._version()
        return self._read(version, list(version["folders"]))

    def read_like(self, rows: DataFrame) -> DataFrame:
        """The rows of all buckets that the keys of ``rows`` fall in."""
        version = self._version()
        return self._read(version, self._touched(version, rows))

    def _touched(self, version: dict, rows: DataFrame) -> list[str]:
        found = rows.select(self._bucket(version).alias("b")).distinct().collect()  # at most one row for each bucket
        return sorted(str(r.b) for r in found)

    def update(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], batch: int) -> None:
        """Replace the buckets of ``rows`` by ``merge`` of what they hold and ``rows``, under one new version."""
        version = self._version()
        touched = self._touched(version, rows)
        merged = merge(self._read(version, touched).unionByName(rows))
        folder = f"data/{uuid.uuid4().hex}"
        merged.withColumn("bucket", self._bucket(version)).repartition("bucket").write.partitionBy("bucket").parquet(f"{self._root}/{folder}")
        folders = {b: f for b, f in version["folders"].items() if b not in touched}
        written = self._files.get_file_info(fs.FileSelector(f"{self._base}/{folder}"))
        folders |= {e.base_name.partition("=")[2]: folder for e in written if e.type == fs.FileType.Directory}
        self._publish(version | {"number": version["number"] + 1, "batch": batch, "folders": folders})

    def _publish(self, version: dict) -> None:
        self._files.create_dir(f"{self._base}/versions", recursive=True)
        unfinished = f"{self._base}/versions/{uuid.uuid4().hex}.unfinished"
        with self._files.open_output_stream(unfinished) as out:
            out.write(json.dumps(version).encode())
        self._files.move(unfinished, f"{self._base}/versions/{version['number']:012d}.json")

    def unused_folders(self) -> list[str]:
        """Data folders below the root that hold no bucket of the newest version."""
        used = set(self._version()["folders"].values())
        entries = self._files.get_file_info(fs.FileSelector(f"{self._base}/data", allow_not_found=True))
        return sorted(f"data/{e.base_name}" for e in entries if f"data/{e.base_name}" not in used)
