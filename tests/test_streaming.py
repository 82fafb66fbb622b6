import datetime

import pytest

from chorus.streaming import jobs

SCHEMA = "id long, sender string, receiver string, date string, message string"


def day(n):
    return (datetime.date(2021, 1, 1) + datetime.timedelta(days=n - 1)).isoformat()


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def time_zone(request, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_watermark_drops_rows_later_than_the_allowed_lateness(spark, tmp_path, time_zone):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    directory = spark.createDataFrame([("g", "a"), ("h", "a"), ("g", "b")], "group string, username string")
    waves = [
        [(i, "a", "x", day(i), "m") for i in range(1, 11)],
        [(11, "a", "x", day(2), "too late"), (12, "b", "x", day(9), "in time"), (13, "zz", "x", day(9), "unknown")],
        [(14, "b", "x", day(20), "moves the watermark")],
    ]
    for rows in waves:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_available(jobs.daily_counts_with_watermark(jobs.read_log_stream(spark, landing), directory, out, ckpt, "3 days"))
    got = {(r["group"], r["day"].isoformat()): r["messages"] for r in spark.read.parquet(out).collect()}
    assert got[("g", day(2))] == 1 and got[("h", day(2))] == 1
    assert got[("g", day(9))] == 2 and got[("h", day(9))] == 1
    assert ("g", day(20)) not in got


def test_report_stream_restart_without_new_files_changes_nothing(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    directory = spark.createDataFrame([("g", "a"), ("g", "b"), (None, "a")], "group string, username string")
    spark.createDataFrame([(1, "a", "x", "d", "m"), (2, "a", "x", "d", "m"), (3, "c", "x", "d", "m")], SCHEMA) \
        .write.parquet(landing)
    for _ in range(2):
        jobs.run_available(jobs.messages_per_user_stream(jobs.read_log_stream(spark, landing), directory, table, ckpt))
    assert [tuple(r) for r in jobs.current_report(spark, table).collect()] == [(None, 2.0), ("g", 1.0)]


def _drop_last_commit(ckpt):
    """Make the last batch look uncommitted, as after a crash between its write and its commit."""
    import os

    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)


def test_replayed_batches_are_counted_once(spark, tmp_path):
    landing = str(tmp_path / "in")
    directory = spark.createDataFrame([("g", "a"), ("g", "b"), ("h", "b")], "group string, username string")
    for part in range(3):
        rows = [(part * 10 + i, "a" if i % 3 else "b", "x", f"2021-01-0{1 + part}", "m") for i in range(10)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    report_table, report_ckpt = str(tmp_path / "report"), str(tmp_path / "report_ckpt")
    counts_table, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "counts_ckpt")
    alerts, alerts_ckpt = str(tmp_path / "alerts"), str(tmp_path / "alerts_ckpt")
    runs = [
        lambda: jobs.messages_per_user_stream(jobs.read_log_stream(spark, landing), directory, report_table, report_ckpt),
        lambda: jobs.member_count_upsert(jobs.read_log_stream(spark, landing), counts_table, counts_ckpt),
        lambda: jobs.unknown_sender_alerts(jobs.read_log_stream(spark, landing), directory, alerts, alerts_ckpt),
    ]
    for run in runs:
        jobs.run_available(run())
    before = (
        [tuple(r) for r in jobs.current_report(spark, report_table).collect()],
        sorted(map(tuple, jobs.current_sender_counts(spark, counts_table).collect())),
        jobs.read_alerts(spark, alerts).count(),
    )
    assert before[0] == [("g", 15.0), ("h", 12.0)]
    b_day = datetime.date(2021, 1, 3)
    assert before[1] == [("a", 18, b_day), ("b", 12, b_day)]
    for ckpt in (report_ckpt, counts_ckpt, alerts_ckpt):
        assert _drop_last_commit(ckpt) == 2
    for run in runs:
        jobs.run_available(run())
    after = (
        [tuple(r) for r in jobs.current_report(spark, report_table).collect()],
        sorted(map(tuple, jobs.current_sender_counts(spark, counts_table).collect())),
        jobs.read_alerts(spark, alerts).count(),
    )
    assert after == before


def test_alerts_with_one_sender_holding_a_third_of_the_rows(spark, tmp_path):
    rows = [(i, "hot" if i % 3 == 0 else f"u{i % 11}", "x", "d", "m") for i in range(600)] + [(1000, None, "x", "d", "m"), (1001, "", "x", "d", "m")]
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(landing)
    directory = spark.createDataFrame([("g", f"u{i}") for i in range(10)] + [("g", ""), ("g", None), ("h", "u1")], "group string, username string")
    jobs.run_available(jobs.unknown_sender_alerts(jobs.read_log_stream(spark, landing, 2), directory, out, ckpt))
    got = sorted(r["id"] for r in jobs.read_alerts(spark, out).collect())
    assert got == sorted(r[0] for r in rows if r[1] in ("hot", "u10", None, ""))


def test_folded_sender_counts_bound_the_folders_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 3)
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    for i in range(8):
        rows = [(i, "a", "x", day(i + 1), "m"), (i, f"s{i}", "x", "bad", "m")]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    jobs.run_available(jobs.member_count_upsert(jobs.read_log_stream(spark, landing), table, ckpt))
    assert len(jobs._count_folders(spark, table)) == 3
    got = {r["sender"]: (r["messages"], r["last_date"]) for r in jobs.current_sender_counts(spark, table).collect()}
    assert got == {"a": (8, datetime.date(2021, 1, 8)), **{f"s{i}": (1, None) for i in range(8)}}


def test_export_file_read_in_blocks_keeps_its_line_numbers(spark, tmp_path):
    # Made-up export lines; every seventh is too short to be a row.
    lines = [f"{i},short" if i % 7 == 0 else f"{i},a,b,2021-01-01,text {'x' * (i % 50)}" for i in range(1, 4001)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "long.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "in" / "small.csv").write_text("\n5000,a,b,2021-01-01,last line without an end")
    (tmp_path / "in" / "none.csv").write_text("")
    log, bad, ckpt = (str(tmp_path / name) for name in ("log", "bad", "ckpt"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        stream = jobs.read_export_file_stream(spark, str(tmp_path / "in"))
        jobs.run_available(jobs.ingest_export_files(stream, log, bad, ckpt))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.status) for r in spark.read.parquet(bad).collect())
    assert found == [("long.csv", i, "short") for i in range(7, 4001, 7)] + [("small.csv", 1, "empty")]
    assert sorted(r.id for r in spark.read.parquet(log).collect()) == [i for i in range(1, 4001) if i % 7] + [5000]
