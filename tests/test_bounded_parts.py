"""Tasks hold a bounded number of rows, however large the log and however busy one user."""

import pytest
from pyspark.sql import functions as F

from chorus.operators import models, reports
from chorus.session import dealt_by_rows

MESSAGES = 3_000


@pytest.fixture
def parts(monkeypatch):
    """Rows of the largest part of each table that is dealt out, in parts of about 200 rows."""
    largest = []

    def deal(df, rows, *columns):
        dealt = dealt_by_rows(df, rows, *columns, together=200)
        largest.append(dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return dealt

    for module in (models, reports):
        monkeypatch.setattr(module, "dealt_by_rows", deal)
    return largest


@pytest.fixture
def log(spark):
    """Half of the messages are from one user."""
    return spark.range(MESSAGES).select(
        "id", F.when(F.col("id") % 2 == 0, "busy").otherwise(F.concat(F.lit("u"), "id")).alias("sender"),
        F.concat(F.lit("r"), F.col("id") % 1000).alias("receiver"), F.when(F.col("id") % 2 == 0, "good news").otherwise("no news").alias("message"),
    )


def test_words_are_counted_in_bounded_parts(spark, log, parts):
    directory = spark.createDataFrame([("g", "busy")], "group string, username string")
    found = reports.group_keywords(log, directory).collect()
    assert [(r["word"], r["messages"]) for r in found] == [("good", MESSAGES // 2)]
    assert parts and max(parts) <= 2 * 200


def test_correspondents_are_counted_in_bounded_parts(spark, log, parts):
    known = spark.range(1000).select(F.concat(F.lit("r"), "id").alias("username"), F.concat(F.lit("g"), F.col("id") % 4).alias("group"))
    found = models.candidate_groups(log, known).where("username = 'busy'").select("group", "share").collect()
    assert sorted(map(tuple, found)) == [("g0", 0.5), ("g2", 0.5)]
    assert parts and parts[0] <= 2 * 200
