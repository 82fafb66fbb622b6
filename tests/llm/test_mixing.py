import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chorus.llm import mixing
from tests.llm.rows import documents


def targets(sizes, weights, total, cap):
    """Clamp and share out again, source by source."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        water = total - sum(fixed.values())
        share = {s: water * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] >= cap * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: cap * sizes[s] for s in above}


def test_sources_reach_their_capped_targets(spark):
    rng = random.Random(5)
    names = ["b", "a", "Z", "ä", "big", None, "c", "empty", "\U0001F600", "�"]
    sources = [rng.choice(names[:4] + ["big"] * 9 + names[5:7] + names[8:]) for _ in range(400)] + ["empty", "empty"]
    texts = ["w \t" * int(rng.paretovariate(0.9) * 5) for _ in range(400)] + [None, " \n"]
    rows = mixing.plan_mix(documents(spark, texts, sources), [5, 2, 1]).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    want = targets(sizes, [5, 2, 1], 1.5 * sum(sizes.values()), 2.0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s, words in taken.items():
        assert abs(words - want[s]) <= 1
    again = mixing.plan_mix(documents(spark, texts, sources).repartition(7), [5, 2, 1]).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_the_mixed_corpus_holds_whole_documents_as_often_as_planned(spark):
    texts = ["a b  c", "d e", "f\ng h i", "j", None, ""]
    docs = documents(spark, texts, ["x", "x", "x", "y", "y", "y"])
    plan = mixing.plan_mix(docs, [1, 3], epochs=1.2).cache()
    mixed = mixing.apply_mix(docs, plan).collect()
    copies = defaultdict(list)
    for r in mixed:
        assert r.text == texts[r.doc_id]
        copies[r.doc_id].append(r.repetition)
    for r in plan.collect():
        times = sorted(copies[r.doc_id])
        assert times == list(range(1, len(times) + 1)) and abs(len(times) * r["size"] - r.taken) * 2 <= r["size"]
    assert set(docs.columns) < set(mixed[0].asDict())


def test_rows_without_an_id_of_their_own_are_mixed_one_by_one(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f"), (None, "d e f"), (None, None)], ["x"] * 6).withColumn("repetition", F.lit("old"))
    mixed = mixing.mix(docs, [1], epochs=2)
    assert sorted((r.text, r.repetition) for r in mixed.collect()) == sorted((t, n) for t in ["a b", "a b", "c", "d e f", "d e f"] for n in (1, 2))
    assert sorted(mixed.columns) == sorted(docs.columns)


def test_empty_table(spark):
    docs = documents(spark, [])
    plan = mixing.plan_mix(docs, [1])
    assert plan.count() == 0 and mixing.apply_mix(docs, plan).count() == 0
