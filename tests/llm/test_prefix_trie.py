import hashlib
import random

import numpy as np
import pytest

from chorus.llm import prefix_trie
from chorus.llm.prefix_trie import find_close, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, a long, depth string"


def expected(turns, ids):
    """Each node from the list of conversations that start with it."""
    talks = {c: [] for c in ids if c is not None}
    for c, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[c].append((role or "", text or ""))
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(c)
    below = {n: [m for m in members if m[: len(n)] == n] for n in members}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in members}
    rows = []
    for n, convs in members.items():
        ends = sorted(c for c in convs if len(talks[c]) == len(n))
        rows.append((
            min(convs), len(n), min(members[n[:-1]]) if n else None, len(convs), len(children[n]), sum(not children[m] for m in below[n]),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[n] if m), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def trie(spark, turns, ids):
    df = spark.createDataFrame([(*t, 7, "x") for t in turns], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(df, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()), key=repr)


@pytest.mark.parametrize("piece, shard", [(prefix_trie.PIECE, prefix_trie.SHARD), (3, 40)])
def test_agrees_with_listing_all_beginnings(spark, monkeypatch, piece, shard):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rng = random.Random(8)
    turns = [(c, i, rng.choice("ua"), "x" * rng.randrange(3)) for c in range(250) for i in range(rng.choice([0, 1, 2, 3, 5, 11]))]
    # Many conversations are equal, and one is long.
    turns += [(c, i, "u", "same") for c in range(300, 400) for i in range(4)] + [(900, i, "u", "same") for i in range(300)]
    ids = [*range(260), *range(300, 400), 900]
    assert trie(spark, turns, ids) == expected(turns, ids)


def test_odd_rows(spark):
    turns = [(5, 1, None, "é\U0001F600"), (5, None, "u", None), (12, 1, "", "é\U0001F600"), (12, None, "u", ""), (None, 1, "u", "lost"), (-3, 2, "u", ""), (-3, 2, "u", "")]
    ids = [5, 5, 12, -3, None, 70]
    assert trie(spark, turns, ids) == expected(turns, ids)
    assert trie(spark, [], [4]) == expected([], [4])
    assert trie(spark, [], []) == []


def test_closing_parentheses_agree_with_counting():
    rng = random.Random(2)
    steps, depth = [], 0
    while len(steps) < 3000 or depth:
        step = 1 if not depth or len(steps) < 3000 and rng.random() < 0.52 else -1
        steps.append(step)
        depth += step
    want, stack = {}, []
    for i, s in enumerate(steps):
        if s > 0:
            stack.append(i)
        else:
            want[stack.pop()] = i
    opens = np.array(sorted(want))
    assert find_close(np.cumsum(steps), opens).tolist() == [want[i] for i in opens]


def test_subtree_sums_of_a_small_trie():
    nodes, leaves, saved = subtree_sums([["r", "a", "b"], ["r", "a", "c"], ["r", "d"]], [[0, 5, 1], [0, 0, 2], [9, 0]], [0, 10, 0])
    assert dict(zip(nodes, zip(leaves.tolist(), saved.tolist()))) == {"r": (3, 27), "a": (2, 18), "b": (1, 1), "c": (1, 12), "d": (1, 0)}
