import pytest

from chorus.operators import activity
from chorus.plans import activity as plans
from tests.helpers import assert_rows_equal

LOG = "id string, sender string, receiver string, date string, message string"
DIRECTORY = "group string, username string"

# The shared directory of the three golden cases.
GOLDEN_DIRECTORY = [("1", "user1"), ("2", "user2"), ("2", "user3"), ("2", "user4"), ("3", "user5")]


def log_of(spark, pairs):
    rows = [(str(i), s, r, "2022-05-25", "hi there") for i, (s, r) in enumerate(pairs)]
    return spark.createDataFrame(rows, LOG)


def report(spark, pairs, directory):
    d = spark.createDataFrame(directory, DIRECTORY)
    return [tuple(r) for r in activity.messages_per_user(log_of(spark, pairs), d).collect()]


def test_one_sender(spark):
    pairs = [("user1", "user1")] * 3
    assert report(spark, pairs, GOLDEN_DIRECTORY) == [("1", 3.0), ("2", 0.0), ("3", 0.0)]


def test_everyone_sends_with_repeated_id(spark):
    pairs = [("user1", "user2"), ("user1", "user2"), ("user2", "user1"), ("user3", "user2"),
             ("user2", "user1"), ("user4", "user3"), ("user5", "user4")]
    assert report(spark, pairs, GOLDEN_DIRECTORY) == [("1", 2.0), ("2", 1.33), ("3", 1.0)]


def test_some_members_silent(spark):
    pairs = [("user1", "user1")] * 3 + [("user3", "user2"), ("user2", "user3"), ("user3", "user1")]
    assert report(spark, pairs, GOLDEN_DIRECTORY) == [("1", 3.0), ("2", 1.0), ("3", 0.0)]


def test_unknown_and_near_miss_senders(spark):
    pairs = [("a", "x"), ("A", "x"), ("a ", "x"), ("z", "x")]
    assert report(spark, pairs, [("g", "a")]) == [("g", 1.0)]


def test_user_in_two_groups(spark):
    assert report(spark, [("a", "x"), ("a", "x")], [("g", "a"), ("h", "a"), ("h", "b")]) == [("g", 2.0), ("h", 1.0)]


def test_repeated_membership(spark):
    assert report(spark, [("a", "x")] * 3, [("g", "a"), ("g", "a"), ("g", "b")]) == [("g", 2.0)]


def test_nulls(spark):
    pairs = [("a", "x"), ("b", "x"), (None, "x")]
    assert report(spark, pairs, [("g", "a"), ("g", None), (None, "b")]) == [(None, 1.0), ("g", 0.5)]


def test_empty_log_text_order(spark):
    assert report(spark, [], [("2", "a"), ("10", "b")]) == [("10", 0.0), ("2", 0.0)]


def test_rounding_tie(spark):
    directory = [("g", f"m{i}") for i in range(40)]
    assert report(spark, [("m0", "x")] * 23, directory) == [("g", 0.58)]


def test_empty_directory(spark):
    assert report(spark, [("a", "x")], []) == []


def test_schema(spark):
    d = spark.createDataFrame(GOLDEN_DIRECTORY, DIRECTORY)
    out = activity.messages_per_user(log_of(spark, [("user1", "user2")]), d)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [("group", "string"), ("messages_per_user", "double")]


def test_row_order_and_partitioning_do_not_matter(spark):
    pairs = [(f"u{i % 7}", "x") for i in range(50)]
    directory = [(f"g{i % 3}", f"u{i}") for i in range(9)]
    base = report(spark, pairs, directory)
    d = spark.createDataFrame(directory, DIRECTORY).repartition(5)
    shuffled = log_of(spark, list(reversed(pairs))).repartition(7)
    assert [tuple(r) for r in activity.messages_per_user(shuffled, d).collect()] == base


def test_report_matches_oracle(spark, sf001):
    assert_rows_equal(plans.messages_per_user(spark, sf001), plans.MESSAGES_PER_USER_SQL, sf001, ordered=True)


def test_report_matches_oracle_on_odd_rows(spark, odd):
    assert_rows_equal(plans.messages_per_user(spark, odd), plans.MESSAGES_PER_USER_SQL, odd, ordered=True)


@pytest.mark.parametrize("name", ["count_by_sender", "member_message_counts", "row_count", "except_distinct"])
def test_stages_match_oracle(spark, odd, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert_rows_equal(getattr(plans, name)(spark, odd), sql, odd)


def test_preview_rows(spark, odd):
    assert_rows_equal(plans.preview_rows(spark, odd), plans.PREVIEW_ROWS_SQL, odd, ordered=True)


def test_preview_plans_as_top_k(spark, sf0001):
    plan = plans.preview_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_log_scan_reads_only_sender(spark, sf0001):
    plan = plans.messages_per_user(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sender:string>" in plan
