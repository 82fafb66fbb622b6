import math

import numpy as np
from pyspark.sql import functions as F

from chorus.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id long, label int, embedding array<float>, anchor string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def expected(rows, anchors):
    """The definition, row by row."""
    rows = [(i, k, [math.floor(256 * float(np.float32(x))) for x in v]) for i, k, v in rows if i is not None and k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in rows:
        if not anchors(a):
            continue
        score = sorted((-sum(x * y for x, y in zip(vector, v)), i, k) for i, k, v in rows if len(v) == len(vector))
        for p, positive, _ in [s for s in score if s[2] == label and s[1] != a][:5]:
            near = [s for s in score if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(df, every):
    return sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % every == 0).collect())


def test_agrees_with_comparing_all_rows(spark):
    rng = np.random.default_rng(5)
    # Coarse components give many equal scores.
    rows = [(i, int(rng.integers(4)), [float(x) / 4 for x in rng.integers(-2, 5, 6)]) for i in range(700)]
    found = mined(table(spark, rows), 10)
    assert found == expected(rows, lambda i: i % 10 == 0) and len(found) > 500


def test_odd_rows(spark):
    v = [1.0, 0.5]
    rows = [
        (0, 1, v), (0, 1, v), (None, 1, v), (1, None, v), (2, 1, None), (3, 1, [1.0, None]), (4, 1, [float("nan"), 1.0]), (5, 1, [float("inf"), 1.0]),
        (6, 1, v), (7, 1, [0.9, 0.5]), (8, 2, [0.6, 0.5]), (8, 2, [0.6, 0.5]), (9, 2, [0.6, 0.5]), (11, 3, [0.6, 0.5]), (12, 3, [0.1, 0.0]),
        (13, 2, [0.6, 0.5, 0.1]), (10, 5, [-1.0, -1.0]), (20, 1, []), (30, 4, [0.0, 0.0]), (31, 4, [0.0, 0.0]),
    ]
    found = mined(table(spark, rows), 10)
    assert found == expected(rows, lambda i: i % 10 == 0) and found
    assert mined(table(spark, []), 10) == []


def test_large_components_stay_exact():
    a = np.array([[2**30 + 1, 3]])
    assert inner_products(a, a)[0, 0] == (2**30 + 1) ** 2 + 9
