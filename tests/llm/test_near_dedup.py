import random
from collections import Counter

import numpy as np
import pytest

from chorus.llm import near_dedup
from tests.llm.rows import documents, words_of


def similarity(a, b):
    bags = []
    for text in (a, b):
        w = words_of(text)
        bags.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)) if w))
    return sum((bags[0] & bags[1]).values()) / max(1, sum((bags[0] | bags[1]).values()))


def expected(texts):
    """Classes by comparing every pair of texts."""
    name = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if name[i] != name[j] and similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    return name


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_agree_with_comparing_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "...", "one", "One!", "a b", "a b c d e f " * 3000, "a b c d e f " * 2990]
    for size in (30, 120, 400):
        for _ in range(12):
            base = " ".join(rng.choices(vocabulary, k=size))
            texts += [base, base.upper(), edited(rng, base, 1), edited(rng, base, max(1, size // 60)), edited(rng, base, size // 10)]
    # One large group whose members differ more from each other than from the first text.
    base = " ".join(rng.choices(vocabulary, k=500))
    texts += [base] + [edited(rng, base, 7) for _ in range(60)]
    order = list(range(len(texts)))
    found = near_dedup.near_duplicates(documents(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert [classes[i] for i in order] == expected(texts)
    sizes = Counter(classes.values())
    assert all(r.class_size == sizes[r.class_id] and r.kept == (r.doc_id == r.class_id) for r in found)


@pytest.mark.parametrize("couples", [60, 600])
def test_pairs_among_texts_that_share_a_long_passage(spark, couples):
    # Any two texts have similarity 0.76, and the two of a couple 0.81.
    passage = " ".join(f"p{i}" for i in range(400))
    texts = [
        " ".join([passage, *(f"c{couple}x{i}" for i in range(15)), *(f"t{couple}x{side}x{i}" for i in range(47))])
        for couple in range(couples) for side in (0, 1)
    ]
    assert similarity(texts[0], texts[1]) > 0.8 > similarity(texts[0], texts[2]) > 0.75
    found = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_signatures_estimate_the_weighted_similarity(share):
    rng = np.random.default_rng(2)
    true, agree = [], []
    for _ in range(80):
        items, counts = rng.integers(0, 2**63, 200).astype(np.uint64), rng.integers(1, 9, 200)
        a = np.repeat(items, counts)
        b = np.repeat(items, (counts * np.where(rng.random(200) < share, 1, 0.5)).astype(int))
        true.append(near_dedup.bag_similarity(a, b))
        agree.append((near_dedup.bag_min_hash(a) == near_dedup.bag_min_hash(b)).mean())
    assert np.mean(agree) == pytest.approx(np.mean(true), abs=0.015)


def test_empty_table_and_dropping(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0
    docs = documents(spark, [(7, "a b c"), (3, "A, b c"), (9, None), (8, "x")])
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 9, 8}
    repeated = documents(spark, [(1, "a b"), (1, "A b"), (1, "c"), (None, "c"), (None, "d"), (None, "d"), (None, None), (None, None)])
    kept = near_dedup.drop_near_duplicates(repeated).collect()
    # Texts without words are no copies of each other.
    assert sorted((r.text or "").lower() for r in kept) == ["", "", "a b", "c", "d"]
