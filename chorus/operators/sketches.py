"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three run as mergeable partial aggregates (per-key counts or HyperLogLog++
registers, quantile summaries, per-sender counts), so a hot group or sender is folded
map-side and no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions import calendar_date
from chorus.operators.activity import member_message_counts
from chorus.operators.reports import memberships


def approx_distinct_senders_per_group_day(log: DataFrame, directory: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct members of each group sending on each valid day.

    The log is first reduced to one row per (sender, day), which also absorbs a hot
    sender map-side; after the join each (group, member, day) occurs once, so counting
    rows gives the exact value at no more cost than a sketch.  With ``rsd`` the count
    is a HyperLogLog++ estimate of that relative standard deviation instead, for
    callers that merge sketches further.
    """
    days = (
        log.select("sender", calendar_date("date").alias("date"))
        .where(F.col("date").isNotNull() & F.col("sender").isNotNull())
        .groupBy("sender", "date").agg(F.count(F.lit(1)).alias("n"))
    )
    joined = memberships(directory).join(days, F.col("username") == F.col("sender"))
    count = F.count(F.lit(1)) if rsd is None else F.approx_count_distinct("username", rsd)
    return joined.groupBy("group", "date").agg(count.cast("long").alias("active_members"))


def approx_member_count_quantiles(log: DataFrame, directory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of messages per directory row, per group."""
    mc = member_message_counts(log, directory)
    q = F.percentile_approx("count", [0.5, 0.9], accuracy)
    return mc.groupBy("group").agg(q.alias("q")).select(
        "group", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90")
    )


def heavy_hitter_senders(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders writing at least ``share`` of all log rows, with their message counts.

    Counts are exact (map-side combined per sender); the total row count enters as a
    scalar subquery, so no join with the total is needed.
    """
    total = log.select(F.count(F.lit(1))).scalar()
    counts = log.where(F.col("sender").isNotNull()).groupBy("sender").agg(F.count(F.lit(1)).alias("messages"))
    return counts.where(F.col("messages") >= F.lit(share) * total).select("sender", F.col("messages").cast("long"))
