import os

import pytest
from pyspark.sql import functions as F

from chorus.operators.merge import merge_by_id
from chorus.operators.reconcile import reconcile
from chorus.plans import files as plans
from chorus.sources import partitioned
from chorus.sources.import_lines import parse_lines
from tests.helpers import assert_rows_equal

REPORT = "group string, messages_per_user double"


@pytest.mark.parametrize("name", ["parse_import_lines", "write_report_csv", "write_log_by_date", "merge_log_into_table"])
def test_file_jobs_match_oracle_on_odd_rows(spark, odd, name, tmp_path):
    sql = getattr(plans, name.upper() + "_SQL")
    out = str(tmp_path / name)
    assert_rows_equal(getattr(plans, name)(spark, odd, out), sql, odd, ordered=name == "write_report_csv")


def test_csv_report_job_rejects_fewer_than_three_arguments(spark):
    with pytest.raises(ValueError):
        plans.csv_report_job(spark, ["a", "b"])


def test_parse_lines_statuses(spark):
    lines = [
        "", "\r", "id,sender,receiver,date,message", "1,a,b", "x1,a,b,2021-01-01,m",
        "99999999999999999999,a,b,2021-01-01,m", "9223372036854775808,a,b,2021-01-01,m",
        "5,a,b,2021-02-30,m", "6,null,b,2021-02-28,m, with, commas\r", "7,a,b,2021-02-28,",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    got = {r["line_no"]: r for r in parse_lines(df).collect()}
    assert [got[i]["status"] for i in range(len(lines))] == [
        "empty", "empty", "header", "short", "bad_id", "bad_id", "bad_id", "bad_date", "ok", "ok"]
    assert got[8]["sender"] is None and got[8]["message"] == "m, with, commas" and got[8]["id"] == 6
    assert got[9]["message"] == ""


def test_log_by_day_rerun_replaces_only_written_days(spark, tmp_path):
    schema = "id long, sender string, receiver string, date string, message string"
    first = spark.createDataFrame([(1, "a", "b", "2021-01-01", "x"), (2, "a", "b", "bad", "y")], schema)
    second = spark.createDataFrame([(3, "a", "b", "2021-01-02", "z")], schema)
    out = str(tmp_path / "t")
    partitioned.write_log_by_day(first, out)
    partitioned.write_log_by_day(second, out)
    partitioned.write_log_by_day(second, out)
    got = sorted(r["id"] for r in partitioned.read_log_by_day(spark, out).collect())
    assert got == [1, 2, 3]
    nulls = partitioned.read_log_by_day(spark, out).where(F.col("day").isNull()).count()
    assert nulls == 1


def test_merge_is_idempotent_and_replaces_repeated_target_ids(spark):
    schema = "id long, sender string, receiver string, date string, message string"
    target = spark.createDataFrame([(1, "t", "t", "2021-01-01", "old"), (1, "t", "t", "2021-01-01", "old"),
                                    (2, "t", "t", "2021-01-01", "keep")], schema)
    incoming = spark.createDataFrame([(1, "b", "x", "2021-01-02", "new"), (1, "a", "x", "2021-01-02", "newer"),
                                      (3, None, "x", None, "ins")], schema)
    once = merge_by_id(target, incoming)
    twice = merge_by_id(once, incoming)
    want = [(1, "a", "x", "2021-01-02", "newer"), (2, "t", "t", "2021-01-01", "keep"), (3, None, "x", None, "ins")]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(want, key=repr)


def test_reconcile_counts_repeats_and_rejects_schema_change(spark):
    received = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 0.5)], REPORT)
    expected = spark.createDataFrame([("b", 2.01), (None, 0.5), (None, 0.5), ("c", 1.0)], REPORT)
    got = sorted(map(tuple, reconcile(expected, received).collect()), key=repr)
    assert got == sorted([("extra", "a", 1.0, 1), ("extra", "b", 2.0, 1), ("missing", "b", 2.01, 1),
                          ("missing", None, 0.5, 1), ("missing", "c", 1.0, 1)], key=repr)
    assert reconcile(received, received).count() == 0
    with pytest.raises(ValueError):
        reconcile(expected.withColumnRenamed("group", "group_id"), received)


def test_keyed_merge_rewrites_only_touched_blocks_and_is_idempotent(spark, tmp_path):
    import os

    from chorus.operators.merge import merge_into_keyed_table, read_keyed_table, write_keyed_table

    schema = "id long, sender string, receiver string, date string, message string"
    start = spark.createDataFrame([(5, "t", "t", "d", "old"), (5, "t", "t", "d", "old"), (25, "u", "u", "d", "far")], schema)
    path = str(tmp_path / "keyed")
    write_keyed_table(start, path, width=10)
    incoming = spark.createDataFrame([(5, "b", "x", "d2", "new"), (5, "a", "x", "d2", "newer"), (7, None, None, None, None)], schema)
    for _ in range(2):
        merge_into_keyed_table(spark, path, incoming, width=10)
        got = sorted(map(tuple, read_keyed_table(spark, path).collect()), key=repr)
        assert got == sorted([(5, "a", "x", "d2", "newer"), (7, None, None, None, None), (25, "u", "u", "d", "far")], key=repr)
    # The block that no incoming id falls into was written once only.
    assert [v for v in sorted(os.listdir(path)) if os.path.exists(f"{path}/{v}/id_block=2")] == ["v=0"]
    with pytest.raises(FileExistsError):
        write_keyed_table(start, path, width=10)


def test_merge_that_stops_before_its_end_loses_no_row(spark, tmp_path):
    from chorus.operators.merge import merge_into_keyed_table, read_keyed_table, write_keyed_table

    schema = "id long, sender string, receiver string, date string, message string"
    path = str(tmp_path / "keyed")
    old = [(i, "t", "t", "d", "old") for i in range(30)]
    write_keyed_table(spark.createDataFrame(old, schema), path, width=10)
    incoming = spark.createDataFrame([(i, "t", "t", "d", "new") for i in (3, 12, 40)], schema)
    # The job reaches some rows, writes files, and fails on one of them.
    failing = incoming.withColumn("message", F.when(F.col("id") == 12, F.raise_error(F.lit("stopped")).cast("string")).otherwise(F.col("message")))
    with pytest.raises(Exception, match="stopped"):
        merge_into_keyed_table(spark, path, failing, width=10)
    # A stop during the last step: some blocks are in place, the mark of completion isn't.
    spark.createDataFrame([(3, "t", "t", "d", "half", 0)], schema + ", id_block long").write.partitionBy("id_block").parquet(f"{path}/v=5")
    (tmp_path / "keyed" / "v=5" / "_SUCCESS").unlink()
    rows = lambda: sorted(map(tuple, read_keyed_table(spark, path).collect()))
    assert rows() == old
    merge_into_keyed_table(spark, path, incoming, width=10)
    assert rows() == sorted([r for r in old if r[0] not in (3, 12)] + [tuple(r) for r in incoming.collect()])
