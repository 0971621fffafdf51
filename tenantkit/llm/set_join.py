"""Groups of documents that share most of their word windows.

Documents are brought together by the smallest of their windows under several
orders: two documents whose sets overlap by the share ``s`` agree on each with
probability ``s``, so at 0.75 and 12 orders one pair in 17 million is missed,
and fewer the more alike they are. Within a block, a search for T occurrences
finds the partners of each document among the inverted lists of its windows:
short lists are merged to count how often each document occurs, and the long
lists are only probed for those that can still reach T (DivideSkip; Li, Lu and
Lu, 2008).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.blocks import candidate_blocks
from tenantkit.llm.components import connected_components
from tenantkit.llm.staging import stage
from tenantkit.llm.words import WordHasher, mix, shingle_set, text_bytes

ship_by_value(__name__)

ORDERS = 12
BLOCK_WINDOWS = 1 << 21  # windows that a block holds
SLICE_WINDOWS = 1 << 19  # windows that a task hashes before it passes them on
_HEAP_LIMIT = 512


def pack_windows(windows: np.ndarray) -> bytes:
    """The last 40 bits of each window's hash, in ascending order.

    Two sets of 200,000 windows have a wrong match once in 27 pairs, sets of a
    thousand windows once in a million.
    """
    low = np.sort(windows & np.uint64((1 << 40) - 1))
    return low.astype(np.uint32).tobytes() + (low >> np.uint64(32)).astype(np.uint8).tobytes()


def unpack_windows(packed: bytes) -> np.ndarray:
    n = len(packed) // 5
    return np.frombuffer(packed, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32) | np.frombuffer(packed, np.uint32, n)


def _signatures(docs: DataFrame, text: str, key: str, width: int) -> DataFrame:
    """id, n (windows), low and high (a 128-bit digest of the set), smallest (one window for each order), windows."""
    seeds = mix(np.arange(1, ORDERS + 1, dtype=np.uint64))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            rows, size, keys = [], 0, batch["key"].astype("Int64").array
            for at, one in enumerate(batch["text"], 1):
                found = shingle_set(hasher(text_bytes(one).lower()), width)
                digest = mix(found).sum(dtype=np.uint64), mix(found ^ seeds[0]).sum(dtype=np.uint64)
                # The order's number goes into the bucket, so buckets of different orders stay apart.
                smallest = mix(np.array([mix(found ^ s).min() for s in seeds]) + seeds) if len(found) else seeds[:0]
                rows.append((len(found), *np.array(digest).view(np.int64), smallest.view(np.int64), pack_windows(found)))
                size += len(found)
                if at == len(batch) or size >= SLICE_WINDOWS:
                    out = pd.DataFrame(rows, columns=["n", "low", "high", "smallest", "windows"])
                    out.insert(0, "id", keys[at - len(rows) : at])
                    yield out
                    rows, size = [], 0

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(sign, "id long, n long, low long, high long, smallest array<long>, windows binary")


class _Lists:
    """Inverted lists of some sets: for each element the positions of the sets that hold it, in ascending order."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        lengths = [len(s) for s in sets]
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable").astype(np.int32)  # equal elements stay in the order of their sets
        elements = elements[order]
        first = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]])).astype(np.int32)
        start = np.repeat(first, np.diff(np.append(first, len(elements))))
        del elements
        self.holders = np.repeat(np.arange(len(sets), dtype=np.int32), lengths)[order]
        # For each set and element: where the element's list starts, and how many sets before this one it has.
        back, ends = np.empty(len(order), np.int32), np.cumsum(lengths)[:-1]
        back[order] = np.arange(len(order), dtype=np.int32)
        start = start[back]
        self.start, self.before = np.split(start, ends), np.split(back - start, ends)


def _merge(lists: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets that occur in ``lists`` and how often: by a heap, or by counting where lists are long."""
    if sum(map(len, lists)) <= _HEAP_LIMIT:
        runs = [(k, sum(1 for _ in same)) for k, same in groupby(heapq.merge(*(x.tolist() for x in lists)))]
        return np.array([r[0] for r in runs], np.int64), np.array([r[1] for r in runs], np.int64)
    counts = np.bincount(np.concatenate(lists), minlength=n)
    found = np.flatnonzero(counts)
    return found, counts[found]


def linked_groups(sets: list[np.ndarray], sizes: np.ndarray, percent: int = 75, weight: float = 0.01) -> np.ndarray:
    """For each of the sorted ``sets``, the position of a member of its group.

    Sets link when their intersection is at least ``percent`` % of their union;
    groups are joined by links. Sets already in one group aren't compared.
    """
    group = np.arange(len(sets))
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[k] for k in order], np.asarray(sizes)[order]
    lists = _Lists(sets)
    for k in range(1, len(sets)):
        needed = -(-percent * int(sizes[k]) // 100)  # a smaller partner must hold so many of the elements
        used = np.flatnonzero(lists.before[k])
        if len(used) < needed:
            continue
        lengths, starts = lists.before[k][used], lists.start[k][used]
        by_length = np.argsort(lengths, kind="stable")
        n_long = min(needed - 1, int(needed / (weight * log2(lengths.max() + 1) + 1)))
        short, long = by_length[: len(used) - n_long], by_length[len(used) - n_long :]
        found, counts = _merge([lists.holders[starts[x] : starts[x] + lengths[x]] for x in short], k)
        probes = sets[k][used[long]]
        for other, count in zip(found[counts >= needed - n_long], counts[counts >= needed - n_long], strict=True):
            if group[other] == group[k]:
                continue
            at = np.minimum(np.searchsorted(sets[other], probes), len(sets[other]) - 1)
            both = int(count) + int(np.count_nonzero(sets[other][at] == probes))
            if 100 * both >= percent * (int(sizes[k]) + int(sizes[other]) - both):
                group[group == group[k]] = group[other]
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 75) -> DataFrame:
    """One row (doc_id, n_shingles, component_id) for each document.

    A document's set has its distinct runs of ``width`` words, A-Z in lower
    case, or its whole text if that is shorter. Documents link when the
    intersection of their sets is at least ``percent`` % of the union;
    component_id is the smallest id reachable by links. Documents without words
    link with nothing. So do those without an id, whose component_id is null.
    """
    # The windows are most of the data: they are hashed twice rather than stored.
    hashed = _signatures(docs, text, key, width)
    signed = stage(hashed.drop("windows"), "signatures")
    equal = signed.where("n > 0 and id is not null").groupBy("n", "low", "high").agg(F.min("id").alias("first"))
    first = stage(equal, "distinct-sets")
    facts = signed.select("id", "n", "low", "high", "smallest").join(first, ["n", "low", "high"])
    postings = facts.where("id = first").select(F.explode("smallest").alias("bucket"), "id", F.col("n").alias("weight")).distinct()
    blocks = candidate_blocks(stage(postings, "postings"), BLOCK_WINDOWS, merge_equal=True)
    sets = hashed.select("id", "n", "windows").where("n > 0")

    def link(block: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, rows in block.groupby("bucket"):
            ids = rows["id"].to_numpy()
            groups = linked_groups([unpack_windows(w) for w in rows["windows"]], rows["n"].to_numpy(), percent)
            edges.append(pd.DataFrame({"a": ids, "b": ids[groups]}))
        out = pd.concat(edges)
        return out[out["a"] != out["b"]].drop_duplicates()

    edges = blocks.join(sets, "id").groupBy("block").applyInPandas(link, "a long, b long")
    roots = connected_components(edges)
    found = first.join(roots, first["first"] == roots["node"], "left").select("n", "low", "high", F.coalesce("root", "first").alias("root"))
    return (
        signed.select("id", "n", "low", "high")
        .join(stage(found, "set-components"), ["n", "low", "high"], "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("root", "id")).alias("component_id"))
    )
