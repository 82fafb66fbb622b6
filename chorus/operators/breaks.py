"""Days on which the daily message volume of a group changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.reports import memberships

DAY_MS = 86_400_000
MIN_DAYS = 14


def cheapest_split(counts: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """First positions of the periods into which a series of daily counts is best cut.

    A split costs the squared distances of the days from their period's mean, plus, per cut,
    3 ln(n) times the noise: half the mean squared difference between neighbouring days.
    No period is shorter than ``min_days``.  Of equally cheap splits the one with the fewest
    cuts wins, then the one that cuts first.
    """
    n = len(counts)
    if n < 2 * min_days:
        return [0]
    values = counts.astype("float64")
    total, squares = np.append(0, values.cumsum()), np.append(0, (values**2).cumsum())
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    # Sums in another order differ in their last digits; such splits count as equally cheap.
    close = 1e-10 * (squares[-1] + 1)
    # For each first day of a rest: its least cost, the cuts in it, and where its first period ends.
    cost, cuts, end = np.full(n + 1, np.inf), np.zeros(n + 1, dtype="int64"), np.full(n + 1, n)
    for first in range(n - min_days, -1, -1):
        ends = np.arange(first + min_days, n + 1)
        spread = squares[ends] - squares[first] - (total[ends] - total[first]) ** 2 / (ends - first)
        whole = spread + np.append(penalty + cost[ends[:-1]], 0)
        number = np.append(1 + cuts[ends[:-1]], 0)
        cheap = np.flatnonzero(whole <= whole.min() + close)
        best = cheap[np.argmin(number[cheap])]
        cost[first], cuts[first], end[first] = whole[best], number[best], ends[best]
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def group_activity_breaks(feed: DataFrame, directory: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """[group, from_date, to_date, messages_per_day]: per group with a message, periods of steady volume.

    Repeated rows count once, a message counts in each group of its sender, and days are those
    of UTC.  Spark reduces the feed to one number per group and day; a task then holds the
    series of one group, which is as long as the feed has days.
    """
    messages = feed.where("sent_ms IS NOT NULL").distinct()
    by_sender = messages.groupBy("sender", F.floor(F.col("sent_ms") / DAY_MS).cast("long").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first, last = feed.agg(F.min("sent_ms"), F.max("sent_ms")).first()
    first, last = (0, 0) if first is None else (first // DAY_MS, last // DAY_MS)
    daily = by_sender.join(memberships(directory), F.col("sender") == F.col("username")).groupBy("group", "day").agg(F.sum("n").alias("n"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1, dtype="int64")
        counts[rows["day"] - first] = rows["n"]
        starts = cheapest_split(counts, min_days)
        ends = [*starts[1:], len(counts)]
        return pd.DataFrame({
            "group": [rows["group"].iloc[0]] * len(starts), "first": [first + a for a in starts], "last": [first + b - 1 for b in ends],
            "messages_per_day": [counts[a:b].mean() for a, b in zip(starts, ends)],
        })

    periods = daily.groupBy("group").applyInPandas(split, "group string, first int, last int, messages_per_day double")
    return periods.select("group", F.date_from_unix_date("first").alias("from_date"), F.date_from_unix_date("last").alias("to_date"), "messages_per_day")
