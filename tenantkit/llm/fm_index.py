"""An FM-index over the words of some texts: finds all places of many phrases at once.

The index keeps the Burrows-Wheeler transform of the texts in a wavelet matrix
and the place of every eighth word (Ferragina and Manzini, 2000; Claude and
Navarro, 2012). Phrases are searched from their last word to the first, all in
step, with numpy.
"""

from __future__ import annotations

import numpy as np

from tenantkit.functions.shipping import ship_by_value

ship_by_value(__name__)

SAMPLED = 8  # the index keeps the place of one word in so many


def suffix_array(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """The start of every suffix in ascending order; no suffix may be the beginning of another.

    Sorts by a few symbols first, and then doubles the length compared (Manber
    and Myers, 1990; Larsson and Sadakane, 2007) for suffixes that are still equal.
    """
    n, bits = len(symbols), max(1, int(n_symbols - 1).bit_length())
    length = 62 // bits
    key = np.zeros(n, np.int64)
    for k in range(length):
        key <<= bits
        key[: max(0, n - k)] |= symbols[k:]
    order = np.argsort(key)
    slots, key, rank = np.arange(n), key[order], np.empty(n, np.int64)
    while True:
        # In each turn: the slots whose suffixes are still open, in order, and the keys they were sorted by.
        first = np.concatenate([[True], key[1:] != key[:-1]])
        starts = np.flatnonzero(first)
        rank[order[slots]] = slots[np.repeat(starts, np.diff(np.append(starts, len(slots))))]
        slots = slots[~(first & np.append(first[1:], True))]
        if not len(slots):
            return order
        open_suffixes = order[slots]
        key = rank[open_suffixes] * n + rank[open_suffixes + length]
        by_key = np.argsort(key)
        order[slots], key = open_suffixes[by_key], key[by_key]
        length *= 2


class _Bits:
    """Bits with quick counts of the ones before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        part = np.left_shift(np.uint64(1), (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[places >> 6] + np.bitwise_count(self._words[places >> 6] & part)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._words[places >> 6] >> (places & 63).astype(np.uint64)).astype(np.int64) & 1


class _WaveletMatrix:
    """A sequence of symbols with quick counts of a symbol before a place."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self._levels: list[tuple[int, _Bits, int]] = []
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bits = (symbols >> shift) & 1 == 1
            self._levels.append((shift, _Bits(bits), len(bits) - int(np.count_nonzero(bits))))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._start = np.zeros(n_symbols, np.int64)
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        self._start[symbols[first]] = first

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` occurs before its place."""
        for shift, bits, zeros in self._levels:
            ones = bits.ones(places)
            places = np.where((symbols >> shift) & 1 == 1, zeros + ones, places - ones)
        return places - self._start[symbols]

    def symbol_and_count(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it occurs before."""
        symbols = np.zeros(len(places), np.int64)
        for shift, bits, zeros in self._levels:
            one, ones = bits[places], bits.ones(places)
            symbols |= one << shift
            places = np.where(one == 1, zeros + ones, places - ones)
        return symbols, places - self._start[symbols]


class FmIndex:
    """An index of texts, each an array of word hashes."""

    def __init__(self, texts: list[np.ndarray]) -> None:
        self._words, found = np.unique(np.concatenate(texts), return_inverse=True)
        # Each text ends with a symbol of its own, below those of all words; no phrase runs across it.
        self._texts = len(texts)
        ends = np.cumsum([len(t) for t in texts])
        symbols = np.insert(found.astype(np.int64) + self._texts, ends, np.arange(self._texts))
        self.starts = np.concatenate([[0], ends[:-1] + np.arange(1, self._texts)])  # of the texts in the sequence of symbols
        n_symbols = self._texts + len(self._words)
        order = suffix_array(symbols, n_symbols)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        self._transformed = _WaveletMatrix(symbols[order - 1], n_symbols)
        self._is_sampled = _Bits(order % SAMPLED == 0)
        self._places = order[order % SAMPLED == 0]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, text, word): every occurrence of every phrase.

        ``phrases`` has a row of word hashes for each phrase, of which the last
        ``lengths`` count; a phrase has one word at least.
        """
        width = phrases.shape[1]
        at = np.minimum(np.searchsorted(self._words, phrases), max(0, len(self._words) - 1))
        used = np.arange(width) >= width - lengths[:, None]
        known = self._words[at] == phrases if len(self._words) else np.zeros(phrases.shape, bool)
        phrase = np.flatnonzero((known | ~used).all(axis=1))  # the others have a word that no text has
        symbols, left = at[phrase] + self._texts, lengths[phrase]
        low, high = self._first[symbols[:, -1]], self._first[symbols[:, -1] + 1]
        for k in range(2, width + 1):
            go_on = np.flatnonzero((left >= k) & (low < high))
            symbol = symbols[go_on, -k]
            low[go_on] = self._first[symbol] + self._transformed.count(symbol, low[go_on])
            high[go_on] = self._first[symbol] + self._transformed.count(symbol, high[go_on])
        counts = np.maximum(high - low, 0)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        places = self._locate(rows)
        text = np.searchsorted(self.starts, places, side="right") - 1
        return np.repeat(phrase, counts), text, places - self.starts[text]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """The places of suffixes given by their rank: steps back to a sampled one."""
        places, open_rows, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_rows):
            sampled = self._is_sampled[rows] == 1
            places[open_rows[sampled]] = self._places[self._is_sampled.ones(rows[sampled])] + steps
            open_rows, rows, steps = open_rows[~sampled], rows[~sampled], steps + 1
            symbols, before = self._transformed.symbol_and_count(rows)
            rows = self._first[symbols] + before
        return places
