"""Scores of texts by a hidden Markov model that is trained on the same corpus.

Words are counted over all training documents. Frequent words are symbols of
their own; the others share symbols by their hashes, and the counts say how
probable a word is within its symbol. Baum-Welch training adds up expected
counts over all partitions in every pass, and the scaled forward recursion
gives the exact probability of a text under the model.

To look words up without shuffling texts, a task writes the numbers of its
words in a vocabulary of its own; only vocabularies meet the corpus counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantkit.functions.shipping import ship_by_value
from tenantkit.llm.staging import stage
from tenantkit.llm.words import WordHasher, text_bytes

ship_by_value(__name__)

END = np.array([1], np.uint64)  # stands for the end of a document
STRETCH = 1024  # training reads longer documents in stretches of so many tokens
_VOCABULARY_TOKENS = 4_000_000


class Settings(NamedTuple):
    states: int = 6
    frequent: int = 8192  # words that are symbols of their own
    shared: int = 256  # symbols of all other words
    passes: int = 4


class Corpus(NamedTuple):
    """Encoded documents and what the corpus counts say of each symbol."""

    documents: DataFrame
    tokens: int
    distinct: int
    symbols: np.ndarray  # probability of each symbol; the last stands for unknown words


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row for each symbol, a column for each state


def _encode(docs: DataFrame, text: str, key: str, held_out: Column) -> DataFrame:
    """For each document its tokens as numbers in a vocabulary; for each vocabulary its words and training counts."""

    def flush(docs: list, hashes: list) -> Iterator[pd.DataFrame]:
        lengths = np.array([len(h) for h in hashes])
        trains = np.repeat([not d[1] for d in docs], lengths)
        words, at = np.unique(np.concatenate(hashes), return_inverse=True)
        by_count = np.argsort(-np.bincount(at), kind="stable")  # small numbers for frequent words compress well
        place = np.empty(len(words), np.int32)
        place[by_count] = np.arange(len(words))
        numbers, counts = place[at], np.bincount(at[trains], minlength=len(words))[by_count]
        compress, vocabulary = zstandard.ZstdCompressor(level=1).compress, uuid.uuid4().int >> 65
        tokens = [compress(x.tobytes()) for x in np.split(numbers, np.cumsum(lengths)[:-1])]
        out = pd.DataFrame(docs, columns=["id", "held_out"]).astype({"id": "Int64"})
        yield out.assign(vocabulary=vocabulary, tokens=tokens, words=None, counts=None)
        rest = {"id": [None], "held_out": [None], "vocabulary": [vocabulary], "tokens": [None]}
        yield pd.DataFrame(rest | {"words": [words[by_count].view(np.int64)], "counts": [counts]}).astype({"id": "Int64"})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, docs, hashes, size = WordHasher(), [], [], 0
        for batch in batches:
            for doc_id, held, one in zip(batch["id"].astype("Int64"), batch["held_out"], batch["text"], strict=True):
                docs.append((doc_id, held))
                hashes.append(np.concatenate([hasher(text_bytes(one).lower()), END]))
                size += len(hashes[-1])
                if size >= _VOCABULARY_TOKENS:
                    yield from flush(docs, hashes)
                    docs, hashes, size = [], [], 0
        if docs:
            yield from flush(docs, hashes)

    rows = docs.select(F.col(key).cast("long").alias("id"), held_out.alias("held_out"), F.col(text).alias("text"))
    schema = "id long, held_out boolean, vocabulary long, tokens binary, words array<long>, counts array<long>"
    return stage(rows.mapInPandas(encode, schema), "encoded-documents")


def read_corpus(docs: DataFrame, held_out: Column, settings: Settings = Settings(), text: str = "text", key: str = "doc_id") -> Corpus:
    """Count the words of all documents that aren't ``held_out`` and encode every document as symbols.

    The documents get doc_id, held_out, n_tokens, n_known, base_score (log10
    probability by add-one smoothed word counts), within (log10 probability of
    the words given their symbols) and symbols.
    """
    encoded = _encode(docs, text, key, held_out)
    entries = encoded.where("words is not null").select("vocabulary", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    same = Window.partitionBy("word")
    counted = stage(
        entries.select("vocabulary", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
        .withColumn("total", F.sum("n").over(same))
        .withColumn("once", F.min("vocabulary").over(same) == F.col("vocabulary"))
        .drop("n"),
        "word-counts",
    )
    known = counted.where("once and total > 0")
    tokens, distinct = known.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()
    top = known.select("word", "total").orderBy(F.desc("total"), "word").limit(settings.frequent).toPandas().sort_values("word")
    shared_mass = np.zeros(settings.shared)
    symbol = F.pmod("word", F.lit(settings.shared))
    for r in known.groupBy(symbol.alias("s")).agg(F.sum(F.col("total") + 1).alias("mass")).collect():
        shared_mass[r.s] = r.mass
    np.subtract.at(shared_mass, top["word"].to_numpy() % settings.shared, top["total"].to_numpy() + 1)
    mass = np.concatenate([top["total"] + 1, shared_mass, [1.0]])
    frequent, everything = top["word"].to_numpy(), tokens + distinct + 1

    def look_up(docs: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("at")
        word, total = words["word"].to_numpy(), words["total"].to_numpy()
        at = np.minimum(np.searchsorted(frequent, word), max(len(frequent) - 1, 0))
        own = frequent[at] == word if len(frequent) else np.zeros(len(word), bool)
        symbols = np.where(own, at, len(frequent) + word % settings.shared)
        symbols[total == 0] = len(mass) - 1
        base = np.log10((total + 1) / everything)
        within = np.log10((total + 1) / mass[symbols])
        packer, unpacker, rows = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor(), []
        for packed in docs["tokens"]:
            x = np.frombuffer(unpacker.decompress(packed), np.int32)
            rows.append((len(x), np.count_nonzero(total[x]), base[x].sum(), within[x].sum(), packer.compress(symbols[x].astype(np.uint16).tobytes())))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "within", "symbols"])
        out.insert(0, "doc_id", docs["id"].astype("Int64").array)
        out.insert(1, "held_out", docs["held_out"].to_numpy())
        return out

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, within double, symbols binary"
    plain = encoded.where("tokens is not null").select("vocabulary", "id", "held_out", "tokens")
    found = plain.groupBy("vocabulary").cogroup(counted.select("vocabulary", "at", "word", "total").groupBy("vocabulary")).applyInPandas(look_up, schema)
    return Corpus(stage(found, "symbols"), tokens, distinct, mass / everything)


def _sequences(packed: pd.Series, longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols in one array, and the start and length of each sequence, longest first."""
    unpacker = zstandard.ZstdDecompressor()
    docs = [np.frombuffer(unpacker.decompress(p), np.uint16) for p in packed]
    lengths = np.array([len(d) for d in docs])
    starts = np.cumsum(lengths) - lengths
    if longest:
        pieces = -(-lengths // longest)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + nth * longest
        lengths = np.minimum(np.repeat(lengths, pieces) - nth * longest, longest)
    order = np.argsort(-lengths, kind="stable")
    return np.concatenate(docs), starts[order], lengths[order]


def forward_scores(packed: pd.Series, model: Model) -> np.ndarray:
    """log10 probability of each symbol sequence, by the scaled forward recursion over all of them at once."""
    symbols, starts, lengths = _sequences(packed)
    score, state = np.zeros(len(starts)), np.tile(model.start, (len(starts), 1))
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    for t, n in enumerate(active):
        ahead = state[:n] @ model.move if t else state[:n]
        ahead = ahead * model.emit[symbols[starts[:n] + t]]
        scale = ahead.sum(axis=1)
        score[:n] += np.log10(scale)
        state[:n] = ahead / scale[:, None]
    out = np.empty(len(starts))
    out[np.argsort(-_lengths(packed), kind="stable")] = score
    return out


def _lengths(packed: pd.Series) -> np.ndarray:
    return np.array([zstandard.frame_content_size(p) // 2 for p in packed])


def expected_counts(packed: pd.Series, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over some sequences."""
    symbols, starts, lengths = _sequences(packed, STRETCH)
    states = len(model.start)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    ahead, seen, scales = [], [], []
    for t, n in enumerate(active):
        seen.append(symbols[starts[:n] + t])
        state = (ahead[-1][:n] @ model.move if t else np.tile(model.start, (n, 1))) * model.emit[seen[-1]]
        scales.append(state.sum(axis=1, keepdims=True))
        ahead.append(state / scales[-1])
    moves, emitted = np.zeros((states, states)), []
    back = np.ones((0, states))
    for t in range(len(active) - 1, -1, -1):
        n, later = active[t], len(back)
        now = np.ones((n, states))
        if later:
            weighted = model.emit[seen[t + 1]] * back / scales[t + 1]
            moves += ahead[t][:later].T @ weighted
            now[:later] = weighted @ model.move.T
        back = now
        emitted.append(ahead[t] * back)
    emitted.reverse()
    shares, where = np.concatenate(emitted), np.concatenate(seen)
    emissions = np.column_stack([np.bincount(where, shares[:, k], len(model.emit)) for k in range(states)])
    return emitted[0].sum(axis=0), moves * model.move, emissions


def train(corpus: Corpus, settings: Settings = Settings(), seed: int = 0) -> Model:
    """Train on all documents that aren't held out.

    The start is the corpus distribution with random deviations in each state,
    and states that rarely change. Unknown words have the same probability in
    every state as in the corpus counts.
    """
    random, k, plain = np.random.default_rng(seed), settings.states, corpus.symbols
    known = np.append(np.ones(len(plain) - 1), 0.0)

    def emissions(counts: np.ndarray) -> np.ndarray:
        smooth = (counts + 10.0 * plain[:, None]) * known[:, None]
        smooth *= (1 - plain[-1]) / np.maximum(smooth.sum(axis=0), 1e-300)
        smooth[-1] = plain[-1]
        return smooth

    first = emissions(plain[:, None] * np.exp(random.normal(0, 0.5, (len(plain), k))))
    model = Model(np.full(k, 1 / k), np.full((k, k), 0.02 / k) + 0.98 * np.eye(k), first)
    learn = corpus.documents.where("not held_out").select("symbols")
    for _ in range(settings.passes if corpus.tokens else 0):
        shared = SparkSession.active().sparkContext.broadcast(tuple(model))  # workers don't need this package

        def count(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    part = np.vstack([np.atleast_2d(x) for x in expected_counts(batch["symbols"].iloc[at : at + 2048], Model(*shared.value))])
                    total = part if total is None else total + part
            if total is not None:
                yield pd.DataFrame({"row": np.arange(len(total)), "counts": list(total)})

        sums = [F.sum(F.col("counts")[s]).alias(f"s{s}") for s in range(k)]
        rows = learn.mapInPandas(count, "row int, counts array<double>").groupBy("row").agg(*sums).toPandas().sort_values("row")
        table = rows.drop(columns="row").to_numpy()
        start, move = table[0] + 1e-3, table[1 : k + 1] + 1e-3
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emissions(table[k + 1 :]))
        shared.unpersist()
    return model


def score_documents(corpus: Corpus, model: Model) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document."""
    shared = SparkSession.active().sparkContext.broadcast(tuple(model))  # workers don't need this package

    @F.pandas_udf("double")
    def likelihood(packed: pd.Series) -> pd.Series:
        return pd.Series(forward_scores(packed, Model(*shared.value)))

    score = (F.col("within") + likelihood("symbols")).alias("score")
    return corpus.documents.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", score)
