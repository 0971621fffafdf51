"""Passages of benchmarks in documents.

Benchmark items are cut into windows of ten words. Each task indexes its
documents, a few megabytes at a time, in an FM-index, and looks all windows up
there. Windows lie on shared storage and are read in blocks, so neither the
documents nor the benchmark have to fit anywhere as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.fm_index import FmIndex
from tenantkit.llm.staging import file_system, work_folder
from tenantkit.llm.words import NOT_ALPHANUMERIC, WordHasher, text_bytes, word_bounds

ship_by_value(__name__)

WIDTH = 10
INDEX_WORDS = 1 << 20  # words of documents in one index
BLOCK_WINDOWS = 1 << 16  # windows looked up at once


def benchmark_windows(benchmark: DataFrame, text: str = "text", key: str = "item_id", width: int = WIDTH) -> DataFrame:
    """words binary (64-bit hashes) and items (the ids that have it) of every distinct window of ``width`` words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for item, one in zip(batch["item"], batch["text"], strict=True):
                words = hasher(text_bytes(one).lower())
                length = min(width, len(words))
                if length:
                    windows = np.lib.stride_tricks.sliding_window_view(words, length)
                    yield pd.DataFrame({"words": [w.tobytes() for w in windows], "item": item})

    rows = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, "words binary, item string").groupBy("words").agg(F.collect_set("item").alias("items"))


class _Found:
    """What was found in one document: its words, which of them are hit, and the items."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.edges = np.zeros(len(words) + 1, np.int32)  # windows that start at a word, less those that end before it
        self.items: set[str] = set()

    def hit(self) -> np.ndarray:
        return np.cumsum(self.edges[:-1]) > 0


def _pieces(texts: list[np.ndarray], width: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Groups of (text, first word, words) for one index each; longer texts are cut, with an overlap."""
    group, size = [], 0
    for number, words in enumerate(texts):
        for start in range(0, max(1, len(words) - width + 1), INDEX_WORDS):
            piece = words[start : start + INDEX_WORDS + width - 1]
            group.append((number, start, piece))
            size += len(piece)
            if size >= INDEX_WORDS:
                yield group
                group, size = [], 0
    if group:
        yield group


def _search(found: list[_Found], windows: Iterator[pa.RecordBatch], group: list[tuple[int, int, np.ndarray]], width: int) -> None:
    index = FmIndex([piece for _, _, piece in group])
    for block in windows:
        lengths = pa.compute.binary_length(block["words"]).to_numpy(zero_copy_only=False) // 8
        words = np.zeros((len(lengths), width), np.uint64)
        words[np.arange(width) >= width - lengths[:, None]] = np.frombuffer(b"".join(block["words"].to_pylist()), np.uint64)
        window, piece, place = index.find(words, lengths)
        order = np.argsort(piece, kind="stable")
        window, piece, place = window[order], piece[order], place[order]
        bounds = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]])) if len(piece) else []
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            number, start, _ = group[piece[first]]
            starts = start + place[first:end]
            np.add.at(found[number].edges, starts, 1)
            np.add.at(found[number].edges, starts + lengths[window[first:end]], -1)
            items = block["items"].take(pa.array(np.unique(window[first:end])))
            found[number].items.update(items.flatten().to_pylist())


def _spans(data: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """The character ranges of runs of hit words."""
    starts, ends = word_bounds(data, NOT_ALPHANUMERIC)
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return list(zip(characters[starts[runs[::2]]].tolist(), characters[ends[runs[1::2] - 1]].tolist(), strict=True))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id", width: int = WIDTH
) -> DataFrame:
    """key, n_words, n_hit, items and spans of every document.

    Words are runs of letters and digits, A-Z in lower case. A word is hit if it
    lies in an occurrence of ``width`` words in a row of a benchmark item, or of
    a whole item that is shorter. ``items`` are the ids of the items found, as
    sorted text; an item without an id hits words but isn't listed. ``spans``
    are the ranges of characters from the first to the last word of each run of
    hit words. Null texts have no words, on either side. Repeated documents
    each get a row.
    """
    folder = work_folder(docs.sparkSession, "benchmark-windows")
    benchmark_windows(benchmark, item_text, item_key, width).write.parquet(folder)

    def windows() -> Iterator[pa.RecordBatch]:
        storage, path = file_system(folder)
        return dataset.dataset(path, format="parquet", filesystem=storage).to_batches(batch_size=BLOCK_WINDOWS)

    def search(texts: list[bytes], words: list[np.ndarray]) -> pd.DataFrame:
        found = [_Found(w) for w in words]
        for group in _pieces(words, width):
            _search(found, windows(), group, width)
        hits = [one.hit() for one in found]
        return pd.DataFrame(
            {
                "n_words": [len(w) for w in words],
                "n_hit": [int(np.count_nonzero(h)) for h in hits],
                "items": [sorted(one.items) for one in found],
                "spans": [[{"start": a, "end": b} for a, b in _spans(t, h)] if h.any() else [] for t, h in zip(texts, hits, strict=True)],
            }
        )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            texts, words, first, size = [], [], 0, 0
            for at, one in enumerate(batch["text"], 1):
                texts.append(text_bytes(one).lower())
                words.append(hasher(texts[-1]))
                size += len(words[-1])
                if at == len(batch) or size >= INDEX_WORDS:
                    out = search(texts, words)
                    out.insert(0, "key", batch["key"].iloc[first:at].array)
                    yield out
                    texts, words, first, size = [], [], at, 0

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
    return rows.mapInPandas(find, schema).withColumnRenamed("key", key)


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the character ranges in ``spans``, which are in order and apart; a blank stands for each."""
    zero, end = F.array(F.lit(0)), F.array(F.length(text))
    starts, ends = F.concat(zero, spans["end"]), F.concat(spans["start"], end)
    return F.when(text.isNotNull(), F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a)), " "))
