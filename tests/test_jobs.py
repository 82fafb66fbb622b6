import pytest

from chorus import jobs
from chorus.operators import activity, reports
from chorus.plans import files


def test_csv_report_job_end_to_end_keeps_label_forms(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "part-m-00000").write_text("1,a,b,2021-01-01,hi\n2,a,b,2021-01-01,hi, again\n\n3,b,a,2021-01-02\r\n")
    (logs / "part-m-00001").write_text("id,sender,receiver,date,message\n4,c,a,x,\"q\"\n")
    directory = tmp_path / "directory.csv"
    directory.write_text('username,group\na,null\nb,""\nc,\nd,"x, y"\n')
    out = str(tmp_path / "report")
    got = [tuple(r) for r in files.csv_report_job(spark, [str(logs), str(directory), out]).collect()]
    assert got == [(None, 1.0), ("", 1.0), ("null", 2.0), ("x, y", 0.0)]
    with pytest.raises(Exception):
        files.csv_report_job(spark, [str(logs), str(directory), out])


def test_command_line_rejects_bad_arguments_before_any_work():
    for argv in (["csv-report", "only", "two"], ["unknown"], ["report", "one"],
                 ["full-refresh", "t", "w", "--url", "u", "--table", "T", "--splits", "0"],
                 ["full-refresh", "t", "w", "--url", "u", "--table", "T", "--property", "novalue"],
                 ["full-refresh", "t", "w", "--table", "T"]):
        with pytest.raises(SystemExit):
            jobs.parse(argv)
    args = jobs.parse(["full-refresh", "t", "w", "--url", "u", "--table", "T", "--property", "user=a=b"])
    assert args.splits == 8 and args.property == ["user=a=b"]


def test_hot_sender_holding_a_third_of_the_log(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"u{i % 50}", f"u{i % 7}", "2021-01-01", "m") for i in range(3000)]
    log = spark.createDataFrame(rows, "id long, sender string, receiver string, date string, message string").repartition(6)
    directory = spark.createDataFrame([("g", "hot"), ("h", "hot")] + [("h", f"u{i}") for i in range(50)], "group string, username string")
    got = dict(map(tuple, activity.messages_per_user(log, directory).collect()))
    assert got == {"g": 1000.0, "h": round((1000 + 2000) / 51, 2)}
    plan = activity.messages_per_user(log, directory)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    top = [tuple(r) for r in reports.top_senders_per_group(log, directory, k=1).orderBy("group").collect()]
    assert top == [("g", 1, "hot", 1000), ("h", 1, "hot", 1000)]
