import datetime

from pyspark.sql import functions as F

from chorus.functions import calendar_date


def test_calendar_date_accepts_only_real_days_written_yyyy_mm_dd(spark):
    texts = ["2021-01-25", "2020-02-29", "2021-02-29", "1900-02-29", "2000-02-29", "2021-04-31", "2021-12-31",
             "2021-13-01", "2021-00-10", "2021-01-00", "0001-01-01", "9999-12-31", "2021-1-25", "2021/01/25",
             "25.01.2021", "2021-01-25 ", " 2021-01-25", "2021-01-25\n", "2021-01-25T00:00", "+2021-01-25",
             "２０２１-01-25", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", calendar_date("t").alias("d")).collect()}

    def real(t):
        if t is None or len(t) != 10 or not all(ch.isascii() for ch in t):
            return None
        try:
            return datetime.datetime.strptime(t, "%Y-%m-%d").date() if t[4] == "-" and t[7] == "-" else None
        except ValueError:
            return None

    assert got == {t: real(t) for t in texts}


def test_calendar_date_agrees_with_format_parsing_across_a_range_of_texts(spark):
    years, months, days = 2500, 15, 35
    n = spark.range(years * months * days)
    text = F.format_string("%04d-%02d-%02d", (F.col("id") / (months * days)).cast("int") * 4,
                           ((F.col("id") / days) % months).cast("int"), (F.col("id") % days).cast("int"))
    df = n.select(text.alias("t"))
    by_format = F.try_to_date("t", "yyyy-MM-dd")
    assert df.where(~calendar_date("t").eqNullSafe(by_format)).count() == 0
