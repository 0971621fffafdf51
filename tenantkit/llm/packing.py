"""Packing of tokenised documents into sequences of bounded size.

A sequence has three capacities: its tokens, its documents, and the cost of
attention within its documents (the sum of their squared lengths). Pieces go,
longest first, to the open sequence that they suit best among those with room
in every dimension: the one with the least room left over (residual norm) or
the one whose room is most alike in shape (weighted dot product).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.staging import stage
from tenantkit.llm.tokens import read_tokenizer, release_encoder, worker_encoder

ship_by_value(__name__)


class Capacity(NamedTuple):
    """What one sequence may hold; by default only the tokens bind."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


WEIGHTS = (1.0, 0.02, 0.05)  # of tokens, documents and attention in the choice of a sequence
GROUP_PIECES = 8192


def cut_documents(docs: DataFrame, tokenizer: str, max_tokens: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's pieces: key, piece int, start long, length long, ids binary.

    Documents of up to ``max_tokens`` ids, the end id included, stay whole.
    Longer ones are cut into pieces of ``max_tokens``, of which the first takes
    the remainder. A null text is a document of its end id alone. ``ids`` are
    little-endian unsigned 32-bit numbers, compressed with zstandard.
    """
    content = read_tokenizer(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress = worker_encoder(content), zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = []
            for at, ids in enumerate(encode(batch["text"].to_pylist())):
                first = (len(ids) // 4 - 1) % max_tokens + 1
                ends = range(first, len(ids) // 4 + 1, max_tokens)
                for piece, end in enumerate(ends):
                    start = end - max_tokens if piece else 0
                    rows.append((at, piece, start, end - start, compress(ids[4 * start : 4 * end])))
            if rows:
                at, piece, start, length, packed = zip(*rows, strict=True)
                columns = [batch["key"].take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity(), weights: tuple = WEIGHTS, by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the number of its sequence and its offset there.

    ``by`` is ``norm`` or ``dot``. Equally good sequences: the one opened first.
    A piece that exceeds a capacity by itself raises an error.
    """
    limits = np.array(capacity, float)
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / limits
    if len(needs) and needs.max() > 1 + 1e-12:
        raise ValueError("a piece is larger than a whole sequence may be")
    weights = np.asarray(weights, float)
    room = np.ones((len(lengths), 3))
    filled, sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, first = 0, 0  # sequences before ``first`` are full
    for k in np.argsort(-lengths, kind="stable"):
        left = room[first:opened] - needs[k]
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            if by == "norm":
                best = np.argmin((left[fits] ** 2) @ weights)
            else:
                best = np.argmax(room[first:opened][fits] @ (weights * needs[k]))
            to = first + fits[best]
        else:
            to, opened = opened, opened + 1
        sequence[k], offset[k] = to, filled[to]
        room[to] -= needs[k]
        filled[to] += lengths[k]
        while first < opened and (room[first] < 1 / limits - 1e-12).any():
            first += 1
    return sequence, offset


def pack_sequences(pieces: DataFrame, capacity: Capacity = Capacity(), weights: tuple = WEIGHTS, by: str = "norm") -> DataFrame:
    """The packed sequences: sequence_id long, n_tokens long, tokens binary, pieces array.

    ``tokens`` are little-endian unsigned 32-bit ids. ``pieces`` has, in their
    order, the columns of the pieces inside and the ``offset`` of each.

    Groups of a few thousand pieces, drawn by a hash of the row, are packed at
    the same time; each leaves at most about one sequence partly filled.
    """
    kept = stage(pieces, "pieces")
    groups = max(1, -(-kept.count() // GROUP_PIECES))
    facts = [f for f in kept.schema if f.name != "ids"]

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        release_encoder()
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, weights, by)
        order = np.lexsort((offset, sequence))
        group, bounds = group.take(order), np.append(0, np.cumsum(np.bincount(sequence)))
        unpack, ids = zstandard.ZstdDecompressor().decompress, group["ids"].to_pylist()
        tokens = [b"".join(map(unpack, ids[first:end])) for first, end in pairwise(bounds)]
        inside = [*(group[f.name].combine_chunks() for f in facts), pa.array(offset[order])]
        inside = pa.StructArray.from_arrays(inside, [*(f.name for f in facts), "offset"])
        columns = {
            "sequence_id": pa.array(key[0].as_py() * GROUP_PIECES * 4 + np.arange(len(tokens))),
            "n_tokens": pa.array([len(t) // 4 for t in tokens], pa.int64()),
            "tokens": pa.array(tokens, pa.binary()),
            "pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), inside),
        }
        return pa.table(columns)

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in facts)
    schema = f"sequence_id long, n_tokens long, tokens binary, pieces array<struct<{fields}, offset: long>>"
    grouped = kept.withColumn("_group", F.pmod(F.xxhash64(*kept.columns), F.lit(groups)))
    return grouped.groupBy("_group").applyInArrow(pack, schema)


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """One row for each piece in ``sequences``: its columns, ids_crc32 of the ids found at its place, sequence_id and offset."""
    names = [f.name for f in sequences.schema["pieces"].dataType.elementType if f.name != "offset"]

    def place(piece: Column) -> Column:
        ids = F.substring(F.col("tokens"), (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int"))
        facts = [piece[n].alias(n) for n in names]
        return F.struct(*facts, F.crc32(ids).alias("ids_crc32"), F.col("sequence_id").alias("sequence_id"), piece["offset"].alias("offset"))

    return sequences.select(F.inline(F.transform("pieces", place)))


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), weights: tuple = WEIGHTS, by: str = "norm") -> DataFrame:
    """Where each piece lies in the packed sequences, as ``placed_pieces`` reads it from them."""
    return placed_pieces(pack_sequences(pieces, capacity, weights, by))
