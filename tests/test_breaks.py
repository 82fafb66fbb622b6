import datetime
import math
import random

import numpy as np

from chorus.operators.breaks import DAY_MS, cheapest_split, group_activity_breaks
from chorus.schemas import FEED_SCHEMA


def every_split(n, least):
    """All ways to cut n days into periods of at least so many, as first positions."""
    return [[0]] + [[0, *(first + p for p in rest)] for first in range(least, n - least + 1) for rest in every_split(n - first, least)]


def test_split_is_the_cheapest_of_all():
    rng = random.Random(4)
    cut = 0
    for trial in range(60):
        n, level = rng.randint(1, 17), 0
        series = [(level := rng.choice([level] * 5 + [0, 9])) + rng.randint(0, 1) for _ in range(n)]
        if trial % 5 == 0:
            series = series[: n // 2] + series[: n // 2][::-1]
        if not series:
            continue
        n = len(series)
        noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0
        splits = every_split(n, 3) if n >= 6 else [[0]]
        cost = lambda s: sum(np.var(series[a:b]) * (b - a) for a, b in zip(s, [*s[1:], n])) + 3 * math.log(n) * noise * (len(s) - 1)
        want = min(splits, key=lambda s: (round(cost(s), 7), len(s), s))
        assert cheapest_split(np.array(series), 3) == want
        cut += len(want) > 1
    assert cut > 10


def test_periods_of_groups(spark):
    # Made-up users: a writes 9 messages a day from day 20 on, b one on the first and last day.
    rows = [(1000 * d + i, d * DAY_MS + i, "a", "x", "m") for d in range(20, 40) for i in range(9)]
    rows += [(1, 5, "b", "x", "m"), (1, 5, "b", "x", "m"), (2, 40 * DAY_MS - 1, "b", "x", None), (3, None, "b", "x", "m"), (4, 7, None, "x", "m")]
    directory = [("g", "a"), ("g", "a"), (None, "a"), ("h", "b"), ("silent", "c"), ("g", None)]
    found = group_activity_breaks(spark.createDataFrame(rows, FEED_SCHEMA), spark.createDataFrame(directory, "group string, username string"))
    day = lambda n: datetime.date(1970, 1, 1) + datetime.timedelta(n)
    want = [(g, day(a), day(b), m) for g in ("g", None) for a, b, m in ((0, 19, 0.0), (20, 39, 9.0))] + [("h", day(0), day(39), 0.05)]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert group_activity_breaks(spark.createDataFrame([], FEED_SCHEMA), spark.createDataFrame(directory, "group string, username string")).count() == 0
