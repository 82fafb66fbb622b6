import numpy as np

from chorus.operators.neighbours import nearest_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def check(found, vectors, n=10):
    """Share of rows at least as similar as the exact last neighbour; everything else must hold exactly."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    rows = {}
    for r in found:
        rows.setdefault(r.vec_id, []).append(r)
    good = total = 0
    for i, v in unit.items():
        exact = sorted((float(v @ w) for j, w in unit.items() if j != i and len(w) == len(v)), reverse=True)[:n]
        own = sorted(rows.pop(i, []), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(exact) + 1))
        assert len({r.neighbour for r in own} - {i}) == len(own)
        assert all(abs(r.similarity - unit[r.neighbour] @ v) < 1e-4 for r in own)
        assert all(a.similarity >= b.similarity for a, b in zip(own, own[1:]))
        good += sum(r.similarity >= exact[-1] - 1e-4 for r in own)
        total += len(own)
    assert not rows
    return good / total


def test_most_neighbours_are_found_through_cells(spark):
    rng = np.random.default_rng(1)
    # Clusters of different size, one of them of equal vectors, and vectors without a cluster.
    centres = rng.normal(size=(12, 16))
    vectors = {i: (centres[i % 12 if i % 3 else 0] + 0.4 * rng.normal(size=16)) * rng.uniform(0.1, 50) for i in range(1500)}
    vectors |= {i: centres[1] * 2 for i in range(2000, 2300)} | {i: rng.normal(size=16) for i in range(3000, 3300)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    assert check(nearest_embeddings(df, cell_size=100).collect(), vectors) >= 0.9


def test_odd_vectors_and_few_rows(spark):
    bad = [(90, None), (91, [1.0, None]), (92, [float("nan"), 1.0]), (93, [float("inf"), 1.0]), (94, [0.0, 0.0]), (95, [])]
    vectors = {1: [1.0, 0.0], 2: [3e300, 0.0], 3: [1e-300, 1e-300], 4: [1.0, 2.0, 3.0], 5: [-1.0, 0.5], 6: [1.0, 1.0, 1.0], 7: [1.0]}
    found = nearest_embeddings(spark.createDataFrame([*vectors.items(), *bad], SCHEMA)).collect()
    assert check(found, {i: np.array(v) / max(map(abs, v)) for i, v in vectors.items()}) == 1
    assert nearest_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
