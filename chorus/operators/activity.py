"""The group activity report and its stages.

``messages_per_user`` answers: for each group of the directory, how many messages did
the average member send?  Members who sent nothing count as zero, a repeated directory
row counts again, a user in two groups gives their full count to both, and senders
missing from the directory are ignored.

Plan shape: the log is aggregated to one row per sender *before* the join (partial
aggregation absorbs a hot sender map-side), so the join sees at most one row per
sender and the directory keeps every row as the preserved side of a left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions import ratio_half_up


def count_by_sender(log: DataFrame, sender: str = "sender") -> DataFrame:
    """Rows per exact sender value (null is a value of its own): [sender, count]."""
    return log.groupBy(sender).agg(F.count(F.lit(1)).alias("count"))


def member_left_join(directory: DataFrame, counts: DataFrame, username: str = "username", sender: str = "sender") -> DataFrame:
    """Every directory row with its sender's counts; unmatched rows carry nulls."""
    return directory.join(counts, directory[username] == counts[sender], "left")


def fill_null_counts(df: DataFrame, column: str = "count") -> DataFrame:
    """Silent members: a missing count becomes 0 (only that column is filled)."""
    return df.fillna(0, subset=[column])


def drop_join_key(df: DataFrame, key: str = "sender") -> DataFrame:
    """Remove the redundant join key left by the member join."""
    return df.drop(key)


def member_message_counts(log: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per directory row (repeats kept) with the messages its user sent: [group, username, count]."""
    counts = count_by_sender(log.select("sender"))
    joined = member_left_join(directory.select("group", "username"), counts)
    return drop_join_key(fill_null_counts(joined)).select("group", "username", F.col("count").cast("long").alias("count"))


def avg_by_group(member_counts: DataFrame, value: str = "count", out: str = "messages_per_user") -> DataFrame:
    """Mean of the member counts per group, rounded once to 2 decimals with halves up."""
    return member_counts.groupBy("group").agg(
        ratio_half_up(F.sum(value), F.count(F.lit(1))).alias(out)
    )


def group_order(column: str = "group") -> Column:
    """Ascending code-point order with null first, the order of every group report."""
    return F.col(column).asc_nulls_first()


def sort_by_group(df: DataFrame, column: str = "group") -> DataFrame:
    """Global sort on the group label as text (group_10 before group_2)."""
    return df.orderBy(group_order(column))


def messages_per_user(log: DataFrame, directory: DataFrame) -> DataFrame:
    """The group report: [group, messages_per_user], ordered by group, null first."""
    return sort_by_group(avg_by_group(member_message_counts(log, directory)))


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered report; after a sort this plans as a top-k."""
    return df.limit(n)
