"""Group activity report and its stages, over a folder holding message_log and group_directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import activity
from chorus.sources.tables import group_directory, message_log

# SQL stating the group report, for tests: exact integer half-up rounding of the mean.
MESSAGES_PER_USER_SQL = """
WITH sent AS (SELECT sender, count(*) AS n FROM message_log GROUP BY sender)
SELECT d."group",
       CAST((200 * sum(coalesce(s.n, 0)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS messages_per_user
FROM group_directory d LEFT JOIN sent s ON d.username = s.sender
GROUP BY d."group"
ORDER BY d."group" NULLS FIRST
"""

COUNT_BY_SENDER_SQL = """
SELECT sender, count(*) AS count FROM message_log GROUP BY sender
"""

MEMBER_MESSAGE_COUNTS_SQL = """
WITH sent AS (SELECT sender, count(*) AS n FROM message_log GROUP BY sender)
SELECT d."group", d.username, coalesce(s.n, 0)::BIGINT AS count
FROM group_directory d LEFT JOIN sent s ON d.username = s.sender
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM message_log"

EXCEPT_DISTINCT_SQL = """
SELECT username FROM group_directory
EXCEPT
SELECT sender FROM message_log
"""

PREVIEW_ROWS_SQL = MESSAGES_PER_USER_SQL.strip() + "\nLIMIT 20"


def messages_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Average messages sent per directory member, per group, silent members as zero."""
    return activity.messages_per_user(message_log(spark, folder), group_directory(spark, folder))


def count_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Number of log rows per exact sender value."""
    return activity.count_by_sender(message_log(spark, folder).select("sender"))


def member_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each directory row with the number of messages its user sent, zero for silent members."""
    return activity.member_message_counts(message_log(spark, folder), group_directory(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of log rows, repeats and reused ids included."""
    return message_log(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def except_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directory usernames that never appear as a log sender (null equal to null)."""
    usernames = group_directory(spark, folder).select("username")
    # Distinct first: each task sends a sender once, however many rows they wrote.
    senders = message_log(spark, folder).select(F.col("sender").alias("username")).distinct()
    return usernames.subtract(senders)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the group report in group order."""
    return activity.preview_rows(messages_per_user(spark, folder), 20)
