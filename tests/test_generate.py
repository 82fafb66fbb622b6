import pytest
from pyspark.sql import functions as F

from chorus.functions.synthetic import TEXT_ALPHABET
from chorus.operators import generate
from chorus.plans import generate as plans
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize("name", ["generate_directory", "generate_messages"])
def test_generators_match_oracle(spark, sf0001, name):
    assert_rows_equal(getattr(plans, name)(spark, sf0001), getattr(plans, name.upper() + "_SQL"), sf0001)


def test_generators_do_not_depend_on_partitioning(spark):
    a = generate.generate_messages(spark, 300, 20, seed=5, partitions=1).collect()
    b = generate.generate_messages(spark, 300, 20, seed=5, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_generated_values_stay_in_range(spark):
    log = generate.generate_messages(spark, 500, 200, seed=2)
    rows = log.collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["id"])] == list(range(1, 501))
    assert all(1 <= int(r["sender"][5:]) <= 200 and 1 <= int(r["receiver"][5:]) <= 200 for r in rows)
    assert all(1 <= len(r["message"]) <= 25 and set(r["message"]) <= set(TEXT_ALPHABET) for r in rows)
    dates = {r["id"]: r["date"] for r in rows}
    assert dates[1] == "2021-01-25" and dates[10] == "2021-01-26" and dates[500] == "2021-03-16"
    d = generate.generate_directory(spark, 200, 8, seed=2)
    assert d.select("username").distinct().count() == 200
    assert d.where(~F.col("group").rlike("^group_[1-8]$")).count() == 0


def test_sizes_must_be_positive_integers(spark):
    for bad in (0, -1, 2.5, "3", True):
        with pytest.raises(ValueError):
            generate.generate_messages(spark, bad, 10)
