import random

import pytest

from chorus.operators import scans
from chorus.plans import files
from chorus.sources import export_records
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_restored_rows_match_sql(spark, data_root, tmp_path, size):
    folder = f"{data_root}/{size}"
    restored = files.restore_log_from_exports(spark, folder, str(tmp_path / "out"))
    assert_rows_equal(restored, files.RESTORE_LOG_FROM_EXPORTS_SQL, folder)
    # Every line that counts is in a restored record or in quarantine, once.
    lines = export_records.classified_lines(spark.read.parquet(f"{folder}/import_lines.parquet")).count()
    breaks = sum((r.message or "").count("\n") for r in restored.collect())
    assert restored.count() + breaks + spark.read.parquet(str(tmp_path / "out/quarantine")).count() == lines


def test_a_file_read_by_several_tasks_gives_the_same_records(spark, monkeypatch):
    rng = random.Random(6)
    kinds = ["{n},a,b,2021-03-04,text", "more, text", "{n}", "x,a,b,2021-03-04,bad id", "null", "", "{n},null,b,,null\r", "y,a,b,2021-02-30,no date"]
    # Long runs without a new record reach over whole partitions.
    lines = [rng.choice(kinds if n % 400 < 100 else ["tail,{n}", ""]).format(n=n) for n in range(1, 2001)]
    rows, open_record = [], None
    for n, line in enumerate(lines, 1):
        text = line.removesuffix("\r")
        fields = text.split(",", 4)
        if not text:
            continue
        if fields[0].isdigit() or len(fields) == 5 and fields[3] == "2021-03-04":
            open_record = [n, *fields]
            rows.append(open_record)
        elif open_record:
            open_record[-1] += f"\n{text}"
    want = {(r[0], int(r[1]), *(None if v == "null" else v for v in r[2:])) for r in rows if len(r) == 6 and r[1].isdigit()}
    monkeypatch.setattr(export_records, "lay_out", lambda *a: scans.lay_out(*a, partitions=13))
    table = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines, 1)], "file string, line_no long, line string")
    found, quarantine = export_records.restore_records(table)
    assert {tuple(r)[1:] for r in found.collect()} == want
    assert {r.reason for r in quarantine.collect()} <= {"damaged", "before"} and quarantine.count() > 0
