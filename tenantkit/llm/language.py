"""Language identification by rank-order profiles.

A profile is a list of the most frequent character n-grams (one to three
characters, words padded with a blank) in order of frequency. A text gets the
language whose profile its own list differs from least, by the sum over its
n-grams of how far each is out of place (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value

ship_by_value(__name__)

PROFILE_SIZE = 400
MAX_LANGUAGES = 2000  # profiles are broadcast: at most this many times PROFILE_SIZE n-grams
UNDETERMINED = "und"
_SLICE = 1 << 20  # characters counted at once, so that a very long text needs bounded memory
_BLANK = 32


class GramCounter:
    """Counts a text's n-grams, each packed into one integer of 21 bits a character."""

    def __init__(self) -> None:
        self._letter = np.zeros(0x110000, np.int8)  # 0: not looked up yet, 1: letter, 2: other

    def _codes(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self._letter[codes]
        if not kinds.all():
            for c in np.unique(codes[kinds == 0]):
                self._letter[c] = 1 if chr(c).isalpha() else 2
            kinds = self._letter[codes]
        return np.where(kinds == 1, codes, _BLANK).astype(np.uint64)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The distinct n-grams in ascending order and their counts; both empty without letters."""
        parts = []
        for at in range(0, len(text or ""), _SLICE):
            before = text[at - 1] if at else " "
            codes = self._codes(before + text[at : at + _SLICE] + (text[at + _SLICE : at + _SLICE + 1] or " "))
            a, b, c = codes[:-2], codes[1:-1], codes[2:]
            word = b != _BLANK
            pairs = (b << np.uint64(21)) | c
            grams = np.concatenate(
                [b[word], pairs[word], (a[word] << np.uint64(42)) | pairs[word], ((a << np.uint64(21)) | b)[word & (a == _BLANK)]]
            )
            parts.append(np.unique(grams, return_counts=True))
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return parts[0] if len(parts) == 1 else _sum_counts(parts)


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(which, np.concatenate([p[1] for p in parts])).astype(np.int64)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> pd.DataFrame:
    """Profiles (lang, gram, place from 0) learnt from all rows with both a text and a language.

    Tasks add up the counts of their rows before anything is shuffled. Equally
    frequent n-grams are placed by their characters, so reruns agree.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, totals = GramCounter(), {}
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                pending = [totals[name]] if name in totals else []
                for one in texts:
                    pending.append(counter(one))
                    if len(pending) == 256:
                        pending = [_sum_counts(pending)]
                totals[name] = _sum_counts(pending)
        for name, (grams, counts) in totals.items():
            yield pd.DataFrame({"lang": name, "gram": grams.astype(np.int64), "n": counts})

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles = (
        rows.mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(by_count) - 1)
        .where(F.col("place") < size)
        .select("lang", "gram", "place")
        .limit(MAX_LANGUAGES * size + 1)
        .toPandas()
    )
    if len(profiles) > MAX_LANGUAGES * size:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    return profiles.sort_values(["lang", "place"], ignore_index=True)


def _places(profiles: pd.DataFrame, size: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, all profiles' n-grams in ascending order, and the place of each in each profile (else ``size``)."""
    names = sorted(profiles["lang"].unique())
    grams = np.unique(profiles["gram"].to_numpy(np.uint64))
    places = np.full((len(grams) + 1, len(names)), size, np.int32)  # the last row: n-grams of no profile
    rows = np.searchsorted(grams, profiles["gram"].to_numpy(np.uint64))
    places[rows, np.searchsorted(names, profiles["lang"])] = profiles["place"]
    return names, grams, places


def identify_language(text: Column, profiles: pd.DataFrame, size: int = PROFILE_SIZE) -> Column:
    """A struct ``lang_pred``, ``score`` for each text.

    The score is one less the distance's share of the largest possible one. A
    text that is null or without a letter gets ``und`` and score 0, as does
    every text when no language was learnt. Equal distances go to the first
    language in alphabetical order.
    """
    shared = SparkSession.active().sparkContext.broadcast(_places(profiles, size))

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        names, known, places = shared.value
        counter, rows = GramCounter(), []
        for one in texts:
            grams, counts = counter(one)
            if not len(grams) or not names:
                rows.append((UNDETERMINED, 0.0))
                continue
            grams = grams[np.lexsort((grams, -counts))[:size]]
            at = np.searchsorted(known, grams)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
            found = places[at]
            apart = np.where(found == size, size, np.abs(found - np.arange(len(grams))[:, None])).sum(axis=0)
            best = int(apart.argmin())
            rows.append((names[best], 1.0 - float(apart[best]) / (size * len(grams))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return identify(text)

