import random

import numpy as np

from chorus.llm import quality
from tests.llm.rows import documents


def corpus(n, seed):
    """Plain sentences, and texts in which one part, early or late, is made of symbols."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeionrstlß", k=rng.randint(2, 8))) for _ in range(rng.randint(3, 400))]
        if i % 2:
            at = rng.randrange(len(words))
            words[at : at + 4] = [w + "$$#" for w in words[at : at + 4]]
        texts.append(" ".join(words))
        labels.append(1 - i % 2)
    return texts, labels


def test_held_out_accuracy(spark):
    texts, labels = corpus(400, 1)
    table = spark.createDataFrame([*enumerate(labels), (3, None)], "doc_id long, quality int")
    clashing = documents(spark, texts).selectExpr("*", "'x' AS _id", "'y' AS _label", "'z' AS quality")
    network = quality.fit_quality(clashing, table)
    fresh, truth = corpus(200, 2)
    rows = quality.score_quality(documents(spark, [*fresh, None, "", "a" * 300_000 + " x$$# y$$#"]), network).orderBy("doc_id").collect()
    scores = [r.score for r in rows]
    assert np.mean([(s >= 0.5) == t for s, t in zip(scores, truth)]) > 0.95
    assert scores[200] == scores[201] and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(documents(spark, []), network).count() == 0


def test_chunks_cover_the_whole_text():
    network = quality.train([b"ab"], [1], passes=0)
    network.filters[:] = 0
    for place, byte in enumerate(b"hello"):
        network.filters[place, byte] = 1
    for at in (0, 509, 512, 40_000, 99_995):
        text = b"-" * at + b"hello" + b"-" * (99_995 - at)
        pooled, where = network.pool(text)
        assert pooled.max() == 5 and where[pooled[:, 0].argmax(), 0] == at


def test_very_long_texts_are_not_learned_from(spark):
    table = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, quality int")
    fit = lambda *texts: quality.fit_quality(documents(spark, texts), table, longest=20)
    short, long = fit("good text", "$$$"), fit("good text", "$$$", "x" * 21)
    assert (short.filters == long.filters).all() and (short.filters != fit("good text", "$$$", "x" * 20).filters).any()


def test_no_labels(spark):
    docs = documents(spark, ["a", None])
    network = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, network).count() == 2
