"""Words and word windows of texts as 64-bit hashes, computed with numpy.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Hashing whole texts as arrays avoids a Python
object for each word.
"""

from __future__ import annotations

import numpy as np

from tenantkit.functions.shipping import ship_by_value

ship_by_value(__name__)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 1 << 21  # bytes hashed at once, so that a very long text needs bounded memory
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.ones(256, bool)  # of lower-case text; bytes from 128 on belong to letters
NOT_ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def word_bounds(data: bytes, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in ``data``; ``between`` marks the bytes that part words."""
    edges = np.flatnonzero(np.diff(between[np.frombuffer(data, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


class SpanHasher:
    """Hashes spans of bytes; keeps the powers of its base between calls."""

    def __init__(self, base: int = int(_BASE)) -> None:
        self._base, self._inverse = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self._grow(1 << 14)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(self._base, n), _powers(self._inverse, n)

    def __call__(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(chars) >= len(self._up):
            self._grow(2 * len(chars))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * self._up[: len(chars)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


class WordHasher:
    """Hashes the words of UTF-8 texts; ``between`` marks the bytes that part them."""

    def __init__(self, between: np.ndarray = _SPACE) -> None:
        self._between, self._hash = between, SpanHasher()

    def _hash_slice(self, data: bytes) -> np.ndarray:
        return self._hash(np.frombuffer(data, np.uint8), *word_bounds(data, self._between))

    def __call__(self, data: bytes) -> np.ndarray:
        if len(data) <= _SLICE:
            return self._hash_slice(data)
        found, at = [], 0
        while at < len(data):
            end = at + _SLICE
            while end < len(data) and not self._between[data[end]]:
                end += 1
            found.append(self._hash_slice(data[at:end]))
            at = end
        return np.concatenate(found)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; none when there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * _BASE + words[k : k + n]
    return mix(out)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct word windows; a shorter non-empty text counts as one window."""
    return np.unique(windows(words, min(width, max(len(words), 1))))


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")
