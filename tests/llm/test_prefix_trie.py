"""Prefix tries of made-up conversations, compared with a trie kept in a dictionary."""

import hashlib
import random

import pytest

from tenantkit.llm.prefix_trie import prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows as the operator returns them, for a dictionary from ids to lists of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        children = [p for p in below if len(p) == len(path) + 1]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def turn_rows(conversations):
    return [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("part_weight", [7, 1 << 16])
def test_matches_dictionary(spark, part_weight):
    # Made-up turns: a few words, so that beginnings repeat; one long chain.
    draw = random.Random(part_weight)
    conversations = {c: [("user", draw.choice(["a", "a b", "c"])) for _ in range(draw.randrange(5))] for c in range(70000, 70060)}
    conversations[5] = [("user", "a")] * 40
    conversations[6] = [("user", "a")] * 39 + [("bot", "")]
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    rows = turn_rows(conversations)
    draw.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), everyone, part_weight=part_weight).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_odd_rows(spark):
    # Made-up turns: nulls in each column, a repeated row, a very long text, and a column that is also used inside.
    long_text = "w " * 200_000
    rows = [(1, None, None, None), (1, 2, "u", "x"), (1, 2, "u", "x"), (2, 0, "", ""), (2, 1, "u", long_text), (None, 0, "u", "x")]
    frame = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", depth int")
    expected = plain_trie({1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", ""), ("u", long_text)]})
    assert set(map(tuple, prefix_trie(frame).collect())) == expected
    assert prefix_trie(frame.limit(0)).count() == 0


def test_subtree_sums_of_random_trees():
    draw = random.Random(3)
    for _ in range(50):
        parents = [-1] + [draw.randrange(k) if draw.random() < 0.95 else -1 for k in range(1, 60)]
        own = [draw.randrange(9) for _ in parents]
        sizes, sums = [1] * len(parents), list(own)
        for k in reversed(range(len(parents))):
            if parents[k] >= 0:
                sizes[parents[k]] += sizes[k]
                sums[parents[k]] += sums[k]
        assert subtree_sums(parents, sizes, [own])[0] == sums
