"""Token ids of documents in compressed files that give quick access to single documents.

A file holds one zstandard frame for each document, compressed with a
dictionary that all files share, then an index::

    magic "TOKZDIC1" | frames | index | index size (8 bytes) | SHA-256 of the dictionary

The index has three 64-bit numbers for each document: its key, the end of its
frame in the file and its number of ids. Ids are little-endian unsigned 32-bit
integers. The dictionary lies beside the files under its hash. Which files
count is said by the table that the writer returns, so files that a lost or
repeated task left behind do no harm.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.staging import file_system, stage
from tenantkit.llm.tokens import read_tokenizer, worker_encoder

ship_by_value(__name__)

MAGIC = b"TOKZDIC1"
SAMPLE_DOCUMENTS = 1000  # the dictionary is trained on the start of so many documents
SAMPLE_BYTES = 16384
DICTIONARY_BYTES = 65536
NO_KEY = -(1 << 63)


def train_dictionary(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> bytes:
    """A zstandard dictionary from a sample of serialised documents, at most 16 MB of ids.

    The sample has the documents with the smallest hashes of their keys. Empty
    when there is too little text to train on; documents are then compressed
    without a dictionary.
    """
    content = read_tokenizer(tokenizer)
    chosen = docs.select(F.xxhash64(key).alias("h")).orderBy("h").limit(SAMPLE_DOCUMENTS)
    limit = chosen.agg(F.max("h")).first()[0]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(content)
        for batch in batches:
            # An id takes at least one character, so this much text covers the sample.
            heads = batch["text"].str.slice(0, SAMPLE_BYTES).tolist()
            yield pd.DataFrame({"ids": [ids[:SAMPLE_BYTES] for ids in encoder(heads)]})

    sample = docs.where(F.xxhash64(key) <= F.lit(limit)).select(F.col(text).alias("text"))
    samples = [bytes(r.ids) for r in sample.limit(SAMPLE_DOCUMENTS).mapInPandas(encode, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write all documents in ascending order of their integer key; return the table of the files.

    Its columns: part int (the order of the files), path, documents, tokens.
    Each document ends with id 0; a null text has that id alone. Documents
    without a key come first, those with equal keys in the order of their
    texts' hashes.
    """
    content, dictionary = read_tokenizer(tokenizer), train_dictionary(docs, tokenizer, text, key)
    digest = hashlib.sha256(dictionary).digest()
    storage, root = file_system(folder)
    storage.create_dir(root, recursive=True)
    with storage.open_output_stream(f"{root}/{digest.hex()}.dict") as out:
        out.write(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, storage = worker_encoder(content), file_system(folder)[0]
        compress = zstandard.ZstdCompressor(level=3, **_codec(dictionary)).compress
        batches = (b for b in batches if len(b))
        batch = next(batches, None)
        if batch is None:
            return
        part, index, end = TaskContext.get().partitionId(), [], len(MAGIC)
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}.tok"
        with storage.open_output_stream(path) as out:
            out.write(MAGIC)
            while batch is not None:
                for k, ids in zip(batch["key"], encoder(batch["text"].tolist()), strict=True):
                    frame = compress(ids)
                    out.write(frame)
                    end += len(frame)
                    index.append((k, end, len(ids) // 4))
                batch = next(batches, None)
            table = np.array(index, "<i8")
            out.write(table.tobytes() + table.nbytes.to_bytes(8, "little") + digest)
        yield pd.DataFrame({"part": [part], "path": path, "documents": len(table), "tokens": int(table[:, 2].sum())})

    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.xxhash64(text).alias("h"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key", "h").sortWithinPartitions("key", "h").select("key", "text")
    return stage(ordered.mapInPandas(write, "part int, path string, documents long, tokens long"), "token-files")


class TokenFile:
    """One file opened for reading: the index is read at once, a document only when asked for."""

    def __init__(self, source: BinaryIO, size: int, dictionary: bytes) -> None:
        self._source = source
        source.seek(size - 40)
        tail = source.read(40)
        if tail[8:] != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        source.seek(size - 40 - int.from_bytes(tail[:8], "little"))
        table = np.frombuffer(source.read(int.from_bytes(tail[:8], "little")), "<i8").reshape(-1, 3)
        self.keys, self.ends, self.counts = table.T
        self._decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress

    def ids(self, at: int) -> bytes:
        """The ids of the document at position ``at`` of the file."""
        start = self.ends[at - 1] if at else len(MAGIC)
        self._source.seek(int(start))
        return self._decompress(self._source.read(int(self.ends[at] - start)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """A digest of every document in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` is the number of ids in all documents before it. Frames are read
    one at a time, so a file may be larger than memory.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, root = file_system(folder)
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                with storage.open_input_file(path) as source:
                    size = source.size()
                    source.seek(size - 32)
                    with storage.open_input_stream(f"{root}/{source.read(32).hex()}.dict") as named:
                        file = TokenFile(source, size, named.read())
                    starts = start + np.concatenate([[0], np.cumsum(file.counts)[:-1]])
                    for k in range(0, len(file.keys), 10_000):
                        some = range(k, min(k + 10_000, len(file.keys)))
                        yield pd.DataFrame(
                            {
                                "doc_id": pd.array([None if x == NO_KEY else x for x in file.keys[some]], "Int64"),
                                "start": starts[some],
                                "n_tokens": file.counts[some],
                                "ids_crc32": [zlib.crc32(file.ids(at)) for at in some],
                            }
                        )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).select("part", "path", "start")
    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
