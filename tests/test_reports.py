import pytest

from chorus.plans import reports as plans
from tests.helpers import assert_rows_equal

ORDERED = {"messages_received_per_user", "intra_group_messages_per_user", "normalized_messages_per_user"}
FLOATS = {"group_activity_summary", "intra_group_messages_per_user", "message_length_by_group", "pair_reciprocity_by_group", "group_keywords"}
NAMES = [
    "silent_members", "group_activity_summary", "messages_per_user_rollup", "messages_received_per_user",
    "intra_group_messages_per_user", "group_to_group_matrix", "top_senders_per_group", "daily_message_counts",
    "sender_receiver_pairs", "member_activity_percentiles", "message_length_by_group", "member_activity_span",
    "weekly_active_members", "new_senders_by_date", "group_activity_rank", "messages_per_user_by_date",
    "messages_per_user_by_month", "report_change_since_cutoff", "normalized_messages_per_user",
    "sender_streaks", "group_churn_by_month", "reply_pairs_by_day", "cross_group_bridges",
    "reply_latency_by_group", "pair_reciprocity_by_group", "group_keywords",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_oracle_on_odd_rows(spark, odd, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert_rows_equal(getattr(plans, name)(spark, odd), sql, odd, ordered=name in ORDERED,
                      float_tol=1e-9 if name in FLOATS else 0.0)


def test_streaks_and_churn_on_made_up_rows(spark):
    from chorus.operators import reports

    log = spark.createDataFrame(
        [(1, "a", "x", "2021-01-30", "m"), (2, "a", "x", "2021-01-31", "m"), (3, "a", "x", "2021-02-01", "m"),
         (4, "a", "x", "2021-02-03", "m"), (5, "a", "x", "2021-02-04", "m"), (6, "b", "x", "2021-01-05", "m"),
         (7, "a", "x", "2021-02-01", "m"), (8, "b", "x", "bad", "m"), (9, "c", "x", "2021-03-09", "m")],
        "id long, sender string, receiver string, date string, message string")
    directory = spark.createDataFrame([("g", "a"), ("g", "b"), (None, "c"), ("g", "a")], "group string, username string")
    streaks = {r["username"]: (r["longest_streak"], str(r["streak_start"]), r["active_days"])
               for r in reports.sender_streaks(log, directory).collect()}
    assert streaks == {"a": (3, "2021-01-30", 5), "b": (1, "2021-01-05", 1), "c": (1, "2021-03-09", 1)}
    churn = {(r["group"], r["month"]): (r["active_members"], r["retained"], r["lost"], r["gained"])
             for r in reports.group_churn_by_month(log, directory).collect()}
    assert churn == {("g", "2021-01"): (2, 0, 0, 2), ("g", "2021-02"): (1, 1, 1, 0), ("g", "2021-03"): (0, 0, 1, 0),
                     (None, "2021-03"): (1, 0, 0, 1)}


def test_reply_latency_on_made_up_rows(spark):
    from chorus.operators import reports

    log = spark.createDataFrame(
        [(1, "a", "b", "2021-01-01", "m"), (2, "a", "b", "2021-01-01", "m"), (3, "b", "a", "2021-01-03", "m"),
         (4, "a", "b", "2021-01-05", "m"), (5, "b", "a", "2021-01-05", "m"), (6, "a", "c", "2021-01-02", "m"),
         (7, "a", "b", "bad", "m"), (8, "a", None, "2021-01-01", "m"), (9, "c", "a", "2020-12-31", "m")],
        "id long, sender string, receiver string, date string, message string")
    directory = spark.createDataFrame([("g", "a"), ("g", "a"), ("g", "b"), ("h", "c"), (None, "b")],
                                      "group string, username string")
    got = {r["group"]: tuple(r)[1:] for r in reports.reply_latency_by_group(log, directory).collect()}
    assert got == {"g": (6, 5, 0.17, 1.2, 2, 2), "h": (1, 1, 0.0, 2.0, 2, 2), None: (2, 2, 0.0, 1.0, 0, 2)}


def test_period_grid_is_the_same_whichever_side_is_listed(spark):
    from pyspark.sql import functions as F

    from chorus.operators import reports

    directory = spark.createDataFrame(
        [(f"g{i % 30}" if i % 31 else None, f"u{i}") for i in range(90)] + [("g1", "u1"), ("g2", None)],
        "group string, username string")
    dates = ["2021-01-01", "2021-01-02", "not a date", None]
    log = spark.createDataFrame(
        [(i, f"u{(i * 7) % 95}", "x", dates[i % 4], "m") for i in range(200)],
        "id long, sender string, receiver string, date string, message string")
    whole = reports.messages_per_user_by_period(log, directory, F.col("date"), "date")
    one_key = reports.messages_per_user_by_period(log, directory, F.col("date"), "date", slots=1)
    want = sorted(map(tuple, one_key.collect()), key=repr)
    assert len(want) == 31 * 3
    assert sorted(map(tuple, whole.collect()), key=repr) == want
