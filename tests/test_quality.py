import pytest

from chorus.plans import quality as plans
from tests.helpers import assert_rows_equal

NAMES = ["validate_log_rows", "validate_directory", "dedupe_log_by_id", "duplicate_id_report",
         "late_row_report", "unknown_senders", "clean_directory", "group_member_overlap"]


@pytest.mark.parametrize("name", NAMES)
def test_quality_matches_oracle_on_odd_rows(spark, odd, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert_rows_equal(getattr(plans, name)(spark, odd), sql, odd, float_tol=1e-12)


def test_late_rows_match_with_many_small_blocks(spark, odd):
    from chorus.operators.quality import late_row_report
    from chorus.sources.tables import message_log

    assert_rows_equal(late_row_report(message_log(spark, odd)), plans.LATE_ROW_REPORT_SQL, odd)


def test_validated_log_partitions(spark, odd, tmp_path):
    out = str(tmp_path / "validated")
    counts = {r["status"]: r["rows"] for r in plans.validate_log_rows(spark, odd, out).collect()}
    ok = spark.read.parquet(f"{out}/status=ok").count()
    assert ok == counts.get("ok", 0)
    from chorus.sources.tables import message_log

    assert sum(counts.values()) == message_log(spark, odd).count()


LOG = "id long, sender string, receiver string, date string, message string"


def test_directory_issues_on_made_up_rows(spark):
    from chorus.operators.quality import validate_directory

    rows = [("g1", "user_1"), ("g1", "user_1"), ("g1", "user_1"), (None, "user_2"), (None, "user_2"),
            ("g2", None), ("g2", "user_1"), ("G1 ", "user_3"), ("g3", "User_4"), ("g3", "user_5 "),
            (None, None), (None, None), ("g3", "user_2")]
    got = {r["issue"]: r["rows"] for r in validate_directory(spark.createDataFrame(rows, "group string, username string")).collect()}
    assert got == {"null_group": 4, "null_username": 3, "repeated_row": 4, "bad_username": 2,
                   "multi_group_user": 1, "label_variant": 2}


def test_log_statuses_on_made_up_rows(spark):
    from chorus.operators.quality import count_by_status, log_row_status

    rows = [(1, None, "user_2", "2021-01-01", "m"), (2, "", "user_2", "2021-01-01", "m"),
            (3, "User_1", "user_2", "2021-01-01", "m"), (4, "user_1", None, "2021-01-01", "m"),
            (5, "user_1", "user_2 ", "2021-01-01", "m"), (6, "user_1", "user_2", "2021-02-30", "m"),
            (7, "user_1", "user_2", "2021-1-01", "m"), (8, "user_1", "user_2", "2021-01-01", "é" * 257),
            (9, "user_1", "user_2", "2021-01-01", "😀" * 256), (10, "user_1", "user_2", "2021-01-01", None),
            (11, "user_1", "user_2", None, "")]
    got = {r["status"]: r["rows"] for r in count_by_status(log_row_status(spark.createDataFrame(rows, LOG))).collect()}
    assert got == {"no_sender": 2, "bad_sender": 1, "bad_receiver": 2, "bad_date": 3, "long_message": 1, "ok": 2}


def test_late_rows_and_duplicate_ids_on_made_up_rows(spark):
    from chorus.operators.quality import duplicate_id_report, late_row_report

    rows = [(1, "a", "b", "2021-01-10", "x"), (2, "a", "b", "2021-01-08", "x"), (2, "a", "b", "2021-01-12", "x"),
            (3, "a", "b", "2021-01-05", "x"), (3, "a", "b", "2021-01-05", "x"), (4, "a", "b", "bad", "x"),
            (5, "a", "b", "2021-01-12", "x"), (6, None, None, None, None), (6, None, None, None, None)]
    df = spark.createDataFrame(rows, LOG)
    late = {r["lateness_days"]: r["rows"] for r in late_row_report(df).collect()}
    assert late == {2: 1, 7: 2}
    # One stray id far away leaves the other ids spread over the blocks as before.
    stray = spark.createDataFrame([(2**60, "a", "b", "2021-01-01", "x")], LOG)
    late = {r["lateness_days"]: r["rows"] for r in late_row_report(df.union(stray)).collect()}
    assert late == {2: 1, 7: 2, 11: 1}
    dup = {r["id"]: (r["rows"], r["distinct_rows"], r["conflict"]) for r in duplicate_id_report(df).collect()}
    assert dup == {2: (2, 2, True), 3: (2, 1, False), 6: (2, 1, False)}
