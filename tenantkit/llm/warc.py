"""Web archives (WARC 1.1) in which a repeated payload is stored once.

Pages are first archived as they come, one response record each. Only the
records' headers are then shuffled, by payload digest: of equal payloads one
stays the original, and the others are joined to it and become revisit records
that refer to it. Last, each archive is copied with fresh headers, without the
payloads of revisits. Payloads never pass through a shuffle.

Which archives count is said by the returned table of records, so files that a
lost or repeated task left behind do no harm. Records are gzip members of their
own, as is usual for WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.staging import file_system, stage

ship_by_value(__name__)

ARCHIVE_BYTES = 1 << 30  # an archive is closed once it is this long
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "path string, offset long, length long, page_id long, payload_bytes long, payload_digest string"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(kind: str, page_id: int | None, url: str | None, date: str, digest: str, size: int, payload: bytes, refers: int | None = None) -> bytes:
    """One record; the HTTP header inside states the payload's full size also for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = " ".join((url or "").split()) or "urn:unknown"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    lines += [f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if kind == "revisit":
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{'' if refers is None else refers}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """The headers of an uncompressed record, the full size of its payload, and the payload it holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x[16:]) for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
    return headers, size, payload


def check_payload(headers: dict[str, str], size: int, payload: bytes) -> None:
    """Raise an error if a response record's payload isn't the one that its headers describe."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if headers["WARC-Type"] == "response" and (len(payload), f"sha1:{digest}") != (size, headers["WARC-Payload-Digest"]):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")


def _page_of(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number else None


class _Archives:
    """Archives written one after the other below a folder."""

    def __init__(self, folder: str) -> None:
        self._storage, self._root = file_system(folder)
        self._out, self.path, self._end = None, "", 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        if self._out is None or self._end >= ARCHIVE_BYTES:
            self.close()
            self.path, self._end = f"{self._root}/{uuid.uuid4().hex}.warc.gz", 0
            self._out = self._storage.open_output_stream(self.path, compression=None)
        data = _member(record)
        self._out.write(data)
        self._end += len(data)
        return self.path, self._end - len(data), len(data)

    def close(self) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None


def _read_member(source: BinaryIO, offset: int, length: int) -> bytes:
    source.seek(offset)
    return zlib.decompress(source.read(length), 31)


def archive_pages(pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a response record for each page; return their headers and places in the archives.

    ``date`` is the capture time for all records, such as 2026-01-31T00:00:00Z.
    A null page is an empty payload.
    """
    storage, root = file_system(folder)
    storage.create_dir(root, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archives = _Archives(folder)
        for batch in batches:
            rows = []
            for page_id, address, text in zip(batch["key"], batch["url"], batch["html"], strict=True):
                page_id = None if page_id is None else int(page_id)
                payload = (text or "").encode("utf-8", "surrogatepass")
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                place = archives.add(_record("response", page_id, address, date, digest, len(payload), payload))
                rows.append((*place, page_id, len(payload), digest))
            out = pd.DataFrame(rows, columns=[f.split()[0] for f in _RECORD.split(", ")])
            yield out.astype({"page_id": "Int64"})
        archives.close()

    rows = pages.select(F.col(key).cast("long").cast("string").alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    return stage(rows.mapInPandas(write, _RECORD), "archived-pages")


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``records`` with the page each revisit refers to (``refers_to``) and whether it is one (``revisit``).

    Of equal payloads of at least ``min_bytes``, the record with the largest
    page id is the original; among records with that id, the last by place.
    """
    place = F.struct("page_id", "path", "offset")
    repeated = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max(place).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    originals = stage(repeated.select("payload_digest", "original"), "originals")
    known = records.join(originals, "payload_digest", "left")
    found = known.withColumn("revisit", F.col("original").isNotNull() & ~place.eqNullSafe(F.col("original")))
    return found.withColumn("refers_to", F.when(F.col("revisit"), F.col("original.page_id"))).drop("original")


def _one_task_each(records: DataFrame) -> DataFrame:
    """``records`` dealt by archive into as many partitions as there are archives; rows of one archive stay together."""
    return records.repartition(max(1, records.select("path").distinct().count()), "path")


def rewrite_archives(resolved: DataFrame, source: str, folder: str) -> DataFrame:
    """Copy the archives to ``folder`` with revisit records for repeated payloads.

    Returns the records' new places (path, offset, length). Each task copies
    whole archives, one record at a time.
    """
    storage, root = file_system(folder)
    storage.create_dir(root, recursive=True)

    def copy(group: pd.DataFrame) -> pd.DataFrame:
        archives, rows = _Archives(folder), []
        with file_system(source)[0].open_input_file(group["path"].iloc[0]) as old:
            for r in group.sort_values("offset").itertuples():
                headers, size, payload = parse_record(_read_member(old, r.offset, r.length))
                refers = int(r.refers_to) if r.revisit and not pd.isna(r.refers_to) else None
                kind, kept = ("revisit", b"") if r.revisit else ("response", payload)
                page_id = _page_of(headers["WARC-Record-ID"])
                digest = headers["WARC-Payload-Digest"][5:]
                fresh = _record(kind, page_id, headers["WARC-Target-URI"], headers["WARC-Date"], digest, size, kept, refers)
                rows.append(archives.add(fresh))
        archives.close()
        return pd.DataFrame(rows, columns=["path", "offset", "length"])

    places = resolved.select("path", "offset", "length", "revisit", F.col("refers_to").cast("string").alias("refers_to"))
    return stage(_one_task_each(places).groupBy("path").applyInPandas(copy, "path string, offset long, length long"), "archives")


def read_archives(records: DataFrame, folder: str) -> DataFrame:
    """What the archives say of each record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A response whose payload is cut or altered raises an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage = file_system(folder)[0]
        for batch in batches:
            rows = []
            for path, places in batch.groupby("path"):
                with storage.open_input_file(path) as source:
                    for r in places.itertuples():
                        headers, size, payload = parse_record(_read_member(source, r.offset, r.length))
                        check_payload(headers, size, payload)
                        refers = _page_of(headers.get("WARC-Refers-To", ""))
                        digest = headers["WARC-Payload-Digest"][5:]
                        rows.append((_page_of(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], refers))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return _one_task_each(records).mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
