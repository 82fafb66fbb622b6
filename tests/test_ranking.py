import random

from chorus.operators.ranking import dense_rank_desc


def test_dense_rank_matches_python_across_partitions(spark):
    random.seed(3)
    pool = [round(random.random() * 50, 2) for _ in range(400)] + [1.5, 2.25, 0.0]
    rows = [(f"g{i}", random.choice(pool + [None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "group string, v double").repartition(5)
    got = {r["group"]: r["rank"] for r in dense_rank_desc(df, "v").collect()}
    values = sorted({v for _, v in rows if v is not None}, reverse=True)
    position = {v: i + 1 for i, v in enumerate(values)}
    assert got == {g: (position[v] if v is not None else len(values) + 1) for g, v in rows}


def test_dense_rank_of_empty_and_all_null_inputs(spark):
    empty = spark.createDataFrame([], "group string, v double")
    assert dense_rank_desc(empty, "v").collect() == []
    nulls = spark.createDataFrame([("a", None), ("b", None)], "group string, v double")
    assert sorted(tuple(r) for r in dense_rank_desc(nulls, "v").collect()) == [("a", None, 1), ("b", None, 1)]
