"""Learned views of messaging behaviour: group prediction, daily forecasts, activity segments.

Features are built with joins and partial aggregates over per-pair and per-day
counts; models are Spark ML estimators (distributed fitting) or closed-form least
squares computed as grouped sums.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions import calendar_date
from chorus.operators.graph import vertices
from chorus.operators.reports import memberships
from chorus.session import cut_lineage, dealt_by_rows


def _holdout(username, share: float, seed: int):
    """Deterministic split: a user is held out when a seeded hash of the name falls below ``share``."""
    return F.pmod(F.xxhash64(F.lit(seed), username), F.lit(10_000)) < F.lit(int(share * 10_000))


def candidate_groups(log: DataFrame, known: DataFrame) -> DataFrame:
    """One row per user and group they exchange messages with: [username, group, features...].

    ``known`` [username, group] are the memberships that may be used.  ``share`` is the
    group's part of the user's messages with known members, ``lift`` the log of that share
    against the group's part of all such messages, ``size`` the log of its part of members.
    """
    rows = log.count()
    known_ends = log.select(F.col("sender").alias("src"), F.col("receiver").alias("dst")).where("src <> dst")
    links = dealt_by_rows(known_ends, rows, "src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    both = links.select("weight", F.inline(F.expr("array(struct(src AS username, dst AS v), struct(dst AS username, src AS v))")))
    met = both.join(known.withColumnRenamed("username", "v"), "v").select("username", "group", "weight")
    pairs = dealt_by_rows(met, 2 * rows, "username").groupBy("username", "group").agg(F.sum("weight").alias("w"))
    pairs = cut_lineage(pairs)
    users = pairs.groupBy("username").agg(F.sum("w").alias("user_w"))
    groups = pairs.groupBy("group").agg(F.sum("w").alias("group_w")).join(known.groupBy("group").agg(F.count(F.lit(1)).alias("members")), "group")
    totals = groups.agg(F.sum("group_w").alias("all_w"), F.sum("members").alias("all_members"))
    share = F.col("w") / F.col("user_w")
    return pairs.join(users, "username").join(groups, "group").join(F.broadcast(totals)).select(
        "username", "group", share.alias("share"), F.log(share * F.col("all_w") / F.col("group_w")).alias("lift"),
        F.log(F.col("members") / F.col("all_members")).alias("size"),
    )


def predict_member_group(log: DataFrame, directory: DataFrame, holdout: float = 0.2, seed: int = 17) -> DataFrame:
    """Predict each user's group from the groups of the people they exchange messages with.

    A logistic regression tells, for a user and one group they have contact with, whether
    it is theirs; the likeliest candidate wins.  It is trained on users with exactly one
    declared group, without a held-out seeded share of them, whose memberships serve for no
    feature either.  A user without candidates gets the largest group, with its share of
    members as probability.  Output per user with traffic: declared group (null unless
    exactly one), predicted group, its probability and the split (train, test or unlabeled).
    """
    members = memberships(directory).where(F.col("group").isNotNull())
    single = members.groupBy("username").agg(F.count(F.lit(1)).alias("k"), F.first("group").alias("own")).where("k = 1").select("username", "own")
    known = members.where(~_holdout(F.col("username"), holdout, seed)).select("username", "group")
    split = F.when(F.col("own").isNull(), "unlabeled").when(_holdout(F.col("username"), holdout, seed), "test").otherwise("train")
    candidates = VectorAssembler(inputCols=["share", "lift", "size"], outputCol="features").transform(candidate_groups(log, known))
    candidates = cut_lineage(candidates.join(single, "username", "left").withColumns(
        {"split": split, "label": (F.col("own") == F.col("group")).cast("double")}
    ))
    train = candidates.where("split = 'train'")
    users = vertices(log).withColumnRenamed("id", "username").join(single, "username", "left").withColumn("split", split)
    largest = known.groupBy("group").agg(F.count(F.lit(1)).alias("n")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "group")).alias("first"), F.sum("n").alias("members")
    )
    best = candidates.select("username", F.lit(None).cast("string").alias("group"), F.lit(0.0).alias("p")).limit(0)
    if not train.isEmpty():
        # The tolerance ends the fit; the number of steps is only a guard against a fault.
        model = LogisticRegression(maxIter=1000, tol=1e-6, regParam=1e-4).fit(train)
        best = model.transform(candidates).select("username", "group", vector_to_array("probability")[1].alias("p"))
    best = best.groupBy("username").agg(F.min(F.struct((-F.col("p")).alias("p"), "group")).alias("best"))
    return users.join(best, "username", "left").join(F.broadcast(largest)).select(
        "username", F.col("own").alias("group"), F.coalesce("best.group", "first.group").alias("predicted_group"),
        F.coalesce(-F.col("best.p"), -F.col("first.n") / F.col("members")).alias("probability"), "split",
    )


def daily_group_counts(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Messages per (group, valid day) with any, each row once per group of its sender."""
    per_day = (
        log.select("sender", calendar_date("date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("sender", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    return memberships(directory).join(per_day, F.col("username") == F.col("sender")).groupBy("group", "day").agg(
        F.sum("n").alias("messages")
    )


def forecast_daily_messages(log: DataFrame, directory: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast each group's daily messages for ``horizon`` days after the last log day.

    Model per group: a least-squares linear trend over the days of the log plus the mean
    residual of each day of the week; forecasts are clipped at zero.  Days without messages
    count as zero, but need no rows: they add nothing to sums of messages, and the other
    sums depend on the log's first and last day only.  A log without a valid day gives no rows.
    """
    daily = daily_group_counts(log, directory)
    first, last = log.select(calendar_date("date").alias("day")).agg(F.min("day"), F.max("day")).first()
    if first is None:
        return daily.select("group", F.col("day").alias("date"), F.col("messages").cast("double").alias("forecast_messages"))
    days = (last - first).days + 1
    # Time runs from the middle of the log, so that it sums to zero over all days.
    middle = (days - 1) / 2
    offset = F.datediff("day", F.lit(first))
    # A row without messages for every group, so that silent groups get a forecast too.
    silent = memberships(directory).select("group", F.lit(first).alias("day"), F.lit(0).cast("long").alias("messages")).distinct()
    fit = daily.unionByName(silent).groupBy("group").agg(
        (F.sum("messages") / days).alias("level"),
        (F.sum(F.col("messages") * (offset - middle)) / max(1.0, days * (days**2 - 1) / 12)).alias("slope"),
        *[F.sum(F.when(offset % 7 == k, F.col("messages")).otherwise(0)).alias(f"weekday_{k}") for k in range(7)],
    )

    def value(day: int):
        """The forecast for the ``day``-th day from the log's first."""
        k = day % 7
        same = (days - k + 6) // 7
        if not same:
            return F.col("level") + F.col("slope") * (day - middle)
        # Trend from the mean day of this weekday in the log, on top of that weekday's mean.
        return F.col(f"weekday_{k}") / same + F.col("slope") * (day - k - 7 * (same - 1) / 2)

    future = [
        F.struct(F.date_add(F.lit(first), day).alias("date"), F.greatest(value(day), F.lit(0.0)).alias("forecast_messages"))
        for day in range(days, days + horizon)
    ]
    return fit.select("group", F.inline(F.array(*future)))


SEGMENT_NAMES = ["quiet", "casual", "regular", "heavy", "very_heavy", "top"]


def sender_activity_features(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Per sender: messages, active days, distinct partners, mean text length, directory membership."""
    rows = log.where(F.col("sender").isNotNull())
    base = rows.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.avg(F.coalesce(F.char_length("message"), F.lit(0))).alias("avg_chars")
    )
    days = (
        rows.select("sender", calendar_date("date").alias("d")).where(F.col("d").isNotNull())
        .groupBy("sender", "d").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("sender").agg(F.count(F.lit(1)).alias("active_days"))
    )
    partners = (
        rows.where(F.col("receiver").isNotNull()).groupBy("sender", "receiver").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("sender").agg(F.count(F.lit(1)).alias("partners"))
    )
    known = directory.select(F.col("username").alias("sender")).where(F.col("sender").isNotNull()).distinct()
    feats = base.join(days, "sender", "left").join(partners, "sender", "left").join(
        known.withColumn("member", F.lit(True)), "sender", "left"
    )
    return feats.select(
        F.col("sender").alias("username"), F.col("messages").cast("long"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("partners", F.lit(0)).cast("long").alias("partners"),
        "avg_chars", F.coalesce("member", F.lit(False)).alias("member"),
    )


def sender_activity_clusters(log: DataFrame, directory: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segment senders by k-means on log-scaled, standardized activity features.

    Segments are numbered and named in order of their centre's message volume, so
    segment 0 is the quietest.
    """
    feats = sender_activity_features(log, directory)
    scaled = feats.select(
        "*",
        *[F.log1p(c).alias(f"l_{c}") for c in ("messages", "active_days", "partners", "avg_chars")],
    )
    assembled = VectorAssembler(inputCols=["l_messages", "l_active_days", "l_partners", "l_avg_chars"], outputCol="raw").transform(scaled)
    standard = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    standard = standard.persist()
    model = KMeans(k=k, seed=seed, maxIter=40).fit(standard)
    order = sorted(range(len(model.clusterCenters())), key=lambda c: model.clusterCenters()[c][0])
    spark = log.sparkSession
    names = SEGMENT_NAMES if k <= len(SEGMENT_NAMES) else [f"segment_{i}" for i in range(k)]
    mapping = spark.createDataFrame([(c, i, names[i]) for i, c in enumerate(order)], "prediction int, segment int, segment_name string")
    out = cut_lineage(model.transform(standard).join(F.broadcast(mapping), "prediction").select(
        "username", "segment", "segment_name", "messages", "active_days", "partners", "avg_chars", "member"
    ))
    standard.unpersist()
    return out.select("username", "segment", "segment_name", "messages", "active_days", "partners", "avg_chars", "member")
