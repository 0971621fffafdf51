"""Token ids of texts, by a tokenizer file of the tokenizers library.

Byte-level BPE as in GPT-2 never merges across the blank or line feed before a
word, so a text's ids are those of its pieces in turn, each a word with the
blank before it. The ids of pieces that were met before are looked up by hash,
for many texts at a time with numpy, so there is no Python object for each word.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import tokenizers
from tokenizers import Tokenizer

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.words import SpanHasher

ship_by_value(__name__)

END = (0).to_bytes(4, "little")  # the id that ends each document
_SLICE = 1 << 18  # bytes of text looked up at once
_SLOTS = 1 << 20  # pieces that the table holds at most
_KEPT_IDS = 1 << 22
_LONGEST = 64  # bytes of a piece that is kept
_MARKS = ".,;:!?%&*#$"  # after a word, a run of these is a piece of its own
# Byte-level vocabularies write blanks and unprintable bytes as the characters from 256 on.
_UNPRINTABLE = [b for b in range(256) if b == 32 or not chr(b).isprintable()]
_WRITTEN = {b: chr(256 + k) for k, b in enumerate(_UNPRINTABLE)}
_SOLID = np.ones(256, bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False


class _Table:
    """The ids of pieces by two hashes of 64 bits; a piece may be dropped for a newer one."""

    def __init__(self) -> None:
        self._keys, self._places = np.zeros((2, _SLOTS), np.uint64), np.zeros((2, _SLOTS), np.int32)
        self.ids, self.used = np.zeros(_KEPT_IDS, np.uint32), 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece start and how many there are; -1 for unknown pieces."""
        slot = (keys[0] & np.uint64(_SLOTS - 1)).astype(np.int64)
        missed = np.flatnonzero((self._keys[:, slot] != keys).any(axis=0))
        slot[missed] = (keys[1, missed] & np.uint64(_SLOTS - 1)).astype(np.int64)
        start, count = self._places[:, slot].astype(np.int64)
        count[missed[(self._keys[:, slot[missed]] != keys[:, missed]).any(axis=0)]] = -1
        return start, count

    def add(self, keys: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        slot = (keys[0] & np.uint64(_SLOTS - 1)).astype(np.int64)
        taken = self._keys[0, slot] != 0
        slot[taken] = (keys[1, taken] & np.uint64(_SLOTS - 1)).astype(np.int64)
        self._keys[:, slot], self._places[:, slot] = keys, np.stack([start, count])

    def keep(self, ids: bytes) -> None:
        found = np.frombuffer(ids, np.uint32)
        if self.used + len(found) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(found), np.uint32)])
        self.ids[self.used : self.used + len(found)] = found
        self.used += len(found)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; the strings of special tokens are ordinary text.

    ``tokenizer`` is the content of a tokenizer file with the pre-tokenizer of
    GPT-2: it parts letters from punctuation, and attaches a single blank to
    the word after it.
    """

    def __init__(self, tokenizer: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._rare_space = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search
        self._hashers = SpanHasher(), SpanHasher(0xD6E8FEB86659FD93)
        self._marks = {"": b""}
        self._table = _Table()

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The setting slows encoding down, and matters only where such a string occurs.
        self._tokenizer.encode_special_tokens = any(s in t for t in texts for s in self._special)
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found, others = [b""] * len(pieces), []
        for at, piece in enumerate(pieces):
            word = piece.rstrip(_MARKS)
            letters = word[1:]
            # Latin letters after a blank are surely one piece, which needs no pre-tokenizer.
            if piece[0] == " " and letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
                marks = piece[len(word) :]
                if marks not in self._marks:
                    self._marks[marks] = self._encode([marks])[0]
                written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(_WRITTEN)
                found[at] = array("I", [t.id for t in self._merge(_WRITTEN[32] + written)]).tobytes() + self._marks[marks]
            else:
                others.append(at)
        for at, ids in zip(others, self._encode([pieces[at] for at in others]), strict=True):
            found[at] = ids
        return found

    def _look_up(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each."""
        if self._table.used > _KEPT_IDS * 3 // 4:
            self._table = _Table()
        table, base = self._table, starts[0]
        kept = np.minimum(ends, starts + _LONGEST)
        part = chars[base : kept[-1]]
        keys = np.stack([h(part, starts - base, kept - base) for h in self._hashers])
        long = ends > kept
        keys[:, long] = starts[long]  # not looked up, but different from each other
        first, count = table.find(keys)
        count[long] = -1
        new = np.flatnonzero(count < 0)
        if len(new):
            _, one, same = np.unique(keys[0, new], return_index=True, return_inverse=True)
            learnt = new[one]
            data = chars[base : ends[-1]].tobytes()
            pieces = [data[a:b].decode() for a, b in zip((starts[learnt] - base).tolist(), (ends[learnt] - base).tolist(), strict=True)]
            encoded = self._encode_pieces(pieces)
            counts = np.array([len(ids) // 4 for ids in encoded])
            places = table.used + np.cumsum(counts) - counts
            table.keep(b"".join(encoded))
            first[new], count[new] = places[same], counts[same]
            short = ~long[learnt]
            table.add(keys[:, learnt[short]], places[short], counts[short])
        return table.ids[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())], count

    def _encode_slice(self, texts: list[bytes]) -> Iterator[bytes]:
        chars, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
        if not len(chars):
            yield from [b""] * len(texts)
            return
        # A piece starts at each blank or line feed before another character, and at the start of a text.
        cut = np.append(_SOLID[chars[1:]], False) & ((chars == 32) | (chars == 10))
        cut[ends[ends > 0] - 1] = False
        cut[np.append(0, ends[ends < len(chars)])] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(chars))
        bounds = np.unique(np.searchsorted(starts, np.arange(0, len(chars) + _SLICE, _SLICE)))
        ids, counts = zip(*(self._look_up(chars, starts[a:b], stops[a:b]) for a, b in pairwise(bounds.tolist())), strict=True)
        ids = np.concatenate(ids)
        before = np.append(0, np.cumsum(np.concatenate(counts)))[np.searchsorted(starts, np.append(0, ends))].tolist()
        for first, end in pairwise(before):
            yield ids[first:end].tobytes()

    def __call__(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn, an end id last; a null text counts as empty."""
        waiting, size, whole = [], 0, {}
        for text in texts:
            if text and self._rare_space(text):  # these part words, too, by rules of their own
                whole[len(waiting)] = text
                text = None
            waiting.append((text or "").encode())
            size += len(waiting[-1])
            if size >= _SLICE:
                yield from self._finish(waiting, whole)
                waiting, size, whole = [], 0, {}
        yield from self._finish(waiting, whole)

    def _finish(self, texts: list[bytes], whole: dict[int, str]) -> Iterator[bytes]:
        for at, ids in enumerate(self._encode_slice(texts)):
            yield (self._encode([whole[at]])[0] if at in whole else ids) + END


def worker_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this Python worker, with the words it has met in earlier tasks.

    Code that is shipped to the workers gets new globals in each task, so the
    encoder is kept as an attribute of a module that stays.
    """
    kept = getattr(tokenizers, "_tenantkit_encoder", None)
    if kept is None or kept[0] != tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        kept = (tokenizer, TextEncoder(tokenizer))
        tokenizers._tenantkit_encoder = kept
    return kept[1]


def release_encoder() -> None:
    """Free the memory of this worker's encoder, for tasks that follow the encoding and need it themselves."""
    tokenizers._tenantkit_encoder = None


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks; read where the job is started."""
    return Path(path).read_text(encoding="utf-8")
