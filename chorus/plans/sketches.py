"""Approximate reports over a folder holding message_log and group_directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import sketches as ops
from chorus.sources.tables import group_directory, message_log

HEAVY_HITTER_SENDERS_SQL = """
SELECT sender, count(*)::BIGINT AS messages FROM message_log WHERE sender IS NOT NULL
GROUP BY sender HAVING count(*) >= 0.01 * (SELECT count(*) FROM message_log)
"""

# Exact distinct members per group and day; the default count equals it, a sketch stays near it.
EXACT_DISTINCT_SENDERS_PER_GROUP_DAY_SQL = """
WITH days AS (SELECT DISTINCT sender, try_strptime(date, '%Y-%m-%d')::DATE AS date FROM message_log
              WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
m AS (SELECT DISTINCT "group", username FROM group_directory WHERE username IS NOT NULL)
SELECT m."group", days.date, count(*) AS active_members
FROM m JOIN days ON days.sender = m.username WHERE days.date IS NOT NULL GROUP BY ALL
"""

EXACT_MEMBER_COUNTS_SQL = """
WITH sent AS (SELECT sender, count(*) AS n FROM message_log GROUP BY sender)
SELECT d."group", coalesce(n, 0) AS c FROM group_directory d LEFT JOIN sent ON d.username = sent.sender
"""


def approx_distinct_senders_per_group_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members of each group who sent on each day (exact; a sketch on request)."""
    return ops.approx_distinct_senders_per_group_day(message_log(spark, folder), group_directory(spark, folder))


def approx_member_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of messages per member, per group."""
    return ops.approx_member_count_quantiles(message_log(spark, folder), group_directory(spark, folder))


def heavy_hitter_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders who write at least 1% of all messages."""
    return ops.heavy_hitter_senders(message_log(spark, folder))
