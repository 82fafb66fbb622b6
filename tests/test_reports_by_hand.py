"""Reports on a small made-up log and directory, with values worked out by hand."""

import pytest

from chorus.operators import activity, quality, reports

LOG_ROWS = [
    (1, "a", "b"), (2, "a", "c"), (3, "a", None), (4, "b", "a"), (5, "b", "b"),
    (6, "c", "x"), (7, "A", "a"), (8, None, "a"), (9, "d", "d"),
]
DIRECTORY_ROWS = [("g", "a"), ("g", "b"), ("g", "a"), ("h", "b"), ("h", "c"), ("h", "e"), (None, "d"), ("g", None)]


@pytest.fixture(scope="module")
def tables(spark):
    log = spark.createDataFrame([(i, s, r, "2021-01-01", "m") for i, s, r in LOG_ROWS],
                                "id long, sender string, receiver string, date string, message string")
    directory = spark.createDataFrame(DIRECTORY_ROWS, "group string, username string")
    return log, directory


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_group_report(tables):
    assert [tuple(r) for r in activity.messages_per_user(*tables).collect()] == [(None, 1.0), ("g", 2.0), ("h", 1.0)]


def test_intra_group_report(tables):
    got = {r["group"]: (r["intra_messages_per_user"], r["outside_share"]) for r in reports.intra_group_messages_per_user(*tables).collect()}
    assert got[None] == (1.0, 0.0) and got["g"] == (1.0, 0.4)
    assert got["h"][0] == 0.33 and abs(got["h"][1] - 2 / 3) < 1e-12


def test_summary_rollup_and_percentiles(tables):
    summary = {r["group"]: tuple(r)[1:] for r in reports.group_activity_summary(*tables).collect()}
    assert summary["g"] == (4, 2, 2, 5, 0.0) and summary[None] == (1, 1, 1, 1, 0.0)
    assert summary["h"][:4] == (3, 3, 2, 3) and abs(summary["h"][4] - 1 / 3) < 1e-12
    assert rows(reports.messages_per_user_rollup(*tables)) == rows_of([
        ("group", "g", 4, 8, 2.0), ("group", "h", 3, 3, 1.0), ("group", None, 1, 1, 1.0), ("all", None, 8, 12, 1.5)])
    pct = {r["group"]: tuple(r)[1:] for r in reports.member_activity_percentiles(*tables).collect()}
    assert pct == {"g": (2, 3, 3), "h": (1, 2, 2), None: (1, 1, 1)}


def rows_of(values):
    return sorted(values, key=repr)


def test_name_matching_reports(tables):
    assert rows(quality.unknown_senders(*tables)) == [("A", 1, True)]
    assert [tuple(r) for r in reports.normalized_messages_per_user(*tables).collect()] == [(None, 1.0), ("g", 3.0), ("h", 1.0)]
    assert rows(reports.silent_members(*tables)) == [("h", "e")]
    assert rows(quality.group_member_overlap(tables[1])) == [("g", "h", 1, 0.25)]
