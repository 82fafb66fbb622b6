import random

from pyspark.sql import functions as F

from chorus.operators.scans import lay_out, running


def test_agrees_with_going_through_each_group(spark):
    rng = random.Random(3)
    # One group holds more than a third of the rows and spans several partitions.
    rows = [(rng.choice(["big", "big", "a", "b", None, "c"]), i, rng.choice([None, 1, 2, 5, 9])) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, n int, value long")
    laid = lay_out(df, ["name"], ["n"], partitions=9)
    assert laid.select(F.shiftright("_at", 33)).distinct().count() > 4
    found = running(laid, ["name"], total=("sum", F.col("value")), most=("max", F.col("value")), mixed=("xor", F.col("value")), place=("sum", F.lit(1)))
    state, want = {}, set()
    for name, n, value in rows:
        total, most, mixed, place = state.get(name, (None, None, None, 0))
        if value is not None:
            total, most, mixed = (total or 0) + value, max(most or 0, value), (mixed or 0) ^ value
        state[name] = (total, most, mixed, place + 1)
        want.add((name, n, *state[name]))
    assert {(r.name, r.n, r.total, r.most, r.mixed, r.place) for r in found.collect()} == want
    assert found.columns == ["name", "n", "value", "_at", "total", "most", "mixed", "place"]


def test_empty_table(spark):
    df = spark.createDataFrame([], "name string, n int")
    assert running(lay_out(df, ["name"], ["n"]), ["name"], place=("sum", F.lit(1))).count() == 0
