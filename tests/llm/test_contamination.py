"""Benchmark passages in made-up documents, compared with a plain search."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantkit.llm import contamination
from tenantkit.llm.fm_index import FmIndex, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(text, items, width=10):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = [False] * len(words), set()
    for key, item in items:
        item_words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        length = min(width, len(item_words))
        windows = {tuple(item_words[k : k + length]) for k in range(len(item_words) - length + 1)} if length else set()
        for k in range(len(words) - length + 1 if length else 0):
            if tuple(words[k : k + length]) in windows:
                hit[k : k + length] = [True] * length
                found.add(str(key))
    return len(words), sum(hit), sorted(found - {"None"})


@pytest.mark.parametrize("texts", [[[]], [[1]], [[], [2, 2], []], [[1, 2] * 50, [1, 2] * 50, [2, 1] * 30, [3]]])
def test_index_finds_all_places(texts):
    index = FmIndex([np.array(t, np.uint64) for t in texts])
    phrases = [p for n in (1, 2, 3, 7) for p in {tuple(t[k : k + n]) for t in texts for k in range(len(t) - n + 1)}] + [(9, 9), (1, 9, 2)]
    rows, lengths = np.zeros((len(phrases), 7), np.uint64), np.array([len(p) for p in phrases])
    for row, phrase in zip(rows, phrases, strict=True):
        row[7 - len(phrase) :] = phrase
    found = sorted(zip(*(x.tolist() for x in index.find(rows, lengths)), strict=True))
    assert found == [(p, t, k) for p, phrase in enumerate(phrases) for t, text in enumerate(texts) for k in range(len(text)) if tuple(text[k : k + len(phrase)]) == phrase]


def test_suffix_array_of_repeated_text():
    draw = np.random.default_rng(1)
    symbols = np.append(np.tile(draw.integers(1, 4, 37), 20), 0)
    assert suffix_array(symbols, 4).tolist() == sorted(range(len(symbols)), key=lambda k: symbols[k:].tolist())


@pytest.mark.parametrize("index_words", [40, contamination.INDEX_WORDS])
def test_matches_plain_search(spark, monkeypatch, index_words):
    # Made-up words; documents hold parts of items, whole short items, and items across other marks.
    monkeypatch.setattr(contamination, "INDEX_WORDS", index_words)
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choice(["the", "Été", "x1", "of", "A", "b-c"]) for _ in range(n))
    items = [(k, some(draw.randrange(8, 30))) for k in range(20)] + [(2, some(12)), (None, "Null id"), (30, None), (31, " ,"), (32, "Ünique, word")]
    texts = [some(40) + ", " + items[k % 20][1][3:].upper() + "\n" + some(draw.randrange(90)) for k in range(60)]
    texts += [None, "", "-", "null--ID ünique", "ÜNIQUE word ünique Word", texts[0], "the " * 500 + items[3][1]]
    rows = [(k, t, "7") for k, t in enumerate(texts)] + [(None, items[0][1], "7"), (0, texts[0], "7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    found = contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "n_words", "n_hit", "items").collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(((k, *plain_search(t, items)) for k, t, _ in rows), key=key)
    assert contamination.find_passages(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_spans_are_removed(spark):
    # Made-up text; the item of three words is found twice, once in other letters.
    docs = spark.createDataFrame([(1, "Öh! one, TWO three; rest one two three"), (2, "clean"), (3, None)], "doc_id long, text string")
    found = contamination.find_passages(docs, spark.createDataFrame([(1, "one two three")], "item_id long, text string"))
    clean = docs.join(found, "doc_id").select("doc_id", contamination.without_spans(F.col("text"), F.col("spans")).alias("text"))
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "Öh!  ; rest  ", 2: "clean", 3: None}
