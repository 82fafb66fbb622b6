import datetime
import random

from chorus.operators import models

SCHEMA = "id long, sender string, receiver string, date string, message string"
DIRECTORY = "group string, username string"


def test_group_prediction_beats_majority_on_held_out_users(spark):
    # Made-up network: four groups whose members mostly write to their own group.
    rnd = random.Random(3)
    groups = {f"u{i}": f"g{i % 4}" for i in range(400)}
    by_group = {}
    for u, g in groups.items():
        by_group.setdefault(g, []).append(u)
    rows, i = [], 0
    for u, g in groups.items():
        for _ in range(12):
            peer_group = g if rnd.random() < 0.7 else f"g{rnd.randrange(4)}"
            rows.append((i, u, rnd.choice(by_group[peer_group]), "2021-01-01", "m"))
            i += 1
    log = spark.createDataFrame(rows, SCHEMA)
    directory = spark.createDataFrame([(g, u) for u, g in groups.items()], DIRECTORY)
    out = models.predict_member_group(log, directory, holdout=0.25).collect()
    test = [r for r in out if r["split"] == "test"]
    assert len(test) > 50
    accuracy = sum(r["group"] == r["predicted_group"] for r in test) / len(test)
    assert accuracy > 0.8


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    start = datetime.date(2021, 1, 4)
    rows, i = [], 0
    for d in range(70):
        day = start + datetime.timedelta(days=d)
        n = 10 + d // 7 + (5 if day.weekday() == 0 else 0)
        for _ in range(n):
            rows.append((i, "a", "b", day.isoformat(), "m"))
            i += 1
    log = spark.createDataFrame(rows, SCHEMA)
    directory = spark.createDataFrame([("g", "a")], DIRECTORY)
    got = {r["date"]: r["forecast_messages"] for r in models.forecast_daily_messages(log, directory, 7).collect()}
    assert len(got) == 7
    for day, value in got.items():
        d = (day - start).days
        truth = 10 + d / 7 + (5 if day.weekday() == 0 else 0)
        assert abs(value - truth) < 1.5, (day, value, truth)


def test_forecast_equals_a_fit_over_every_day(spark):
    """Two messages years apart and some gaps: the sums in closed form match a plain fit."""
    import datetime

    import numpy as np

    start, counts = datetime.date(2021, 1, 6), {0: 3, 1: 1, 5: 7, 12: 2, 900: 40}
    rows = [(i, "a", "b", (start + datetime.timedelta(days=d)).isoformat(), "m") for d, n in counts.items() for i in range(n)]
    directory = spark.createDataFrame([("g", "a"), ("silent", "z"), (None, "a")], DIRECTORY)
    got = models.forecast_daily_messages(spark.createDataFrame(rows, SCHEMA), directory, 9).collect()
    days = np.arange(901)
    y = np.array([counts.get(int(d), 0) for d in days])
    slope, level = np.polyfit(days, y, 1)
    rest = y - level - slope * days
    for r in got:
        d = (r["date"] - start).days
        want = max(0.0, level + slope * d + rest[days % 7 == d % 7].mean()) if r["group"] != "silent" else 0.0
        assert abs(r["forecast_messages"] - want) < 1e-9
    assert len(got) == 27


def test_clusters_separate_made_up_heavy_and_light_senders(spark):
    rows, i = [], 0
    for u in range(30):
        heavy = u < 10
        for k in range(200 if heavy else 3):
            rows.append((i, f"s{u}", f"r{k % (50 if heavy else 2)}", f"2021-01-{1 + k % (28 if heavy else 1):02d}", "x" * (80 if heavy else 5)))
            i += 1
    log = spark.createDataFrame(rows, SCHEMA)
    directory = spark.createDataFrame([("g", f"s{u}") for u in range(30)], DIRECTORY)
    out = {r["username"]: r["segment"] for r in models.sender_activity_clusters(log, directory, k=2).collect()}
    assert len(out) == 30
    assert {out[f"s{u}"] for u in range(10)} == {1} and {out[f"s{u}"] for u in range(10, 30)} == {0}


def test_forecast_beats_recent_mean_on_held_out_days(spark, sf001):
    import datetime

    from pyspark.sql import functions as F

    from chorus.functions import calendar_date
    from chorus.sources.tables import group_directory, message_log

    log, directory = message_log(spark, sf001), group_directory(spark, sf001)
    last = log.select(F.max(calendar_date("date"))).first()[0]
    cut = last - datetime.timedelta(days=14)
    train = log.where(calendar_date("date") <= F.lit(cut))
    truth = {(r["group"], r["day"]): r["messages"]
             for r in models.daily_group_counts(log, directory).where(F.col("day") > F.lit(cut)).collect()}
    forecast = {(r["group"], r["date"]): r["forecast_messages"] for r in models.forecast_daily_messages(train, directory, 14).collect()}
    recent = models.daily_group_counts(train, directory).where(F.col("day") > F.lit(cut - datetime.timedelta(days=28)))
    naive = {r["group"]: r["m"] for r in recent.groupBy("group").agg((F.sum("messages") / 28).alias("m")).collect()}
    assert set(truth) <= set(forecast)
    model_error = sum(abs(value - truth.get(k, 0)) for k, value in forecast.items()) / len(forecast)
    naive_error = sum(abs(naive.get(k[0], 0.0) - truth.get(k, 0)) for k in forecast) / len(forecast)
    assert model_error <= naive_error
