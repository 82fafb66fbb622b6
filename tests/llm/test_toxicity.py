import random

import numpy as np

from chorus.llm import toxicity
from tests.llm.rows import documents

# Made up for the test: nonsense words stand for insults.
INSULTS = ["grobnik", "snarfle", "blattering"]


def corpus(spark, seed, n=900):
    rng = random.Random(seed)
    texts, grades = [], []
    for _ in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 300))]
        grade = rng.choice([0, 0, 0, 0, 1, 2])
        for _ in range((0, 1, 6)[grade]):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).upper())
        texts.append(" ".join(words))
        grades.append(grade)
    return documents(spark, texts), grades


def test_grades_of_texts_not_seen_in_training(spark):
    docs, grades = corpus(spark, 1)
    labels = spark.createDataFrame([*enumerate(grades), (4, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 2
    fresh, truth = corpus(spark, 2)
    rows = toxicity.grade_texts(fresh, model).orderBy("doc_id").collect()
    assert np.mean([r.toxic == (g > 0) for r, g in zip(rows, truth)]) > 0.97
    assert np.mean([abs(r.severity - g) for r, g in zip(rows, truth)]) < 0.3
    kept = toxicity.drop_toxic(fresh, model)
    assert kept.columns == fresh.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.toxic}


def test_two_grades_odd_texts_and_empty_tables(spark):
    docs, grades = corpus(spark, 3)
    labels = spark.createDataFrame([(i, min(g, 1)) for i, g in enumerate(grades)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs.selectExpr("*", "'x' AS _id", "'y' AS _grade", "'z' AS toxic"), labels)
    odd = documents(spark, [None, "", "grobnik", "w1 " * 100_000 + "snarfle", (None, "w2"), (None, "w2")])
    assert sorted((r.doc_id or -1, r.toxic) for r in toxicity.grade_texts(odd, model).collect()) == [
        (-1, False), (-1, False), (-1, False), (1, False), (2, True), (3, True)
    ]
    assert toxicity.grade_texts(documents(spark, []), model).count() == 0
    clean = toxicity.fit_severity(docs, labels.limit(0))
    assert not clean.weights and toxicity.grade_texts(odd, clean).where("toxic").count() == 0
    assert len(model.thresholds) == 1


def test_fit_has_the_least_loss_nearby():
    rng = np.random.default_rng(4)
    rows = [sorted(rng.choice(5, rng.integers(0, 4), replace=False).tolist()) for _ in range(300)]
    grades = np.array([min(2, sum(f < 2 for f in r) + (rng.random() < 0.2)) for r in rows])
    weights, thresholds = toxicity._fit_thresholds(rows, grades, 5)

    def loss(weights, thresholds):
        """Minus the log-likelihood, row by row, with the penalty on weights."""
        total = 0.005 * (weights**2).sum()
        for row, grade in zip(rows, grades):
            above = [1.0, *(1 / (1 + np.exp(t - weights[row].sum())) for t in thresholds), 0.0]
            total -= np.log(above[grade] - above[grade + 1])
        return total

    best = loss(weights, thresholds)
    for _ in range(40):
        step = rng.normal(size=7) * 0.05
        assert loss(weights + step[:5], thresholds + step[5:]) > best - 1e-4
