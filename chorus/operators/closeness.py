"""How many users each user can reach by chains of messages, and in how many steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.graph import connected_components, numbered, vertices, with_numbers
from chorus.session import stored

# 2^10 registers, at most about a kilobyte per user; estimates are off by 3% on average.
SKETCH_BITS = 10
# Each component's sample of receivers is kept as the bits of so many 64-bit numbers.
SAMPLE_WORDS = 8
# Share of its component's sample that a user must reach for the sample to tell enough: then
# estimates are off by at most 3% on average, mostly by 1%.
ENOUGH = 0.8


def user_closeness(log: DataFrame, sketch_bits: int = SKETCH_BITS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """[username, reached, closeness]: estimates of the other users within reach, and of the sum of 1 / distance.

    Most users of a message graph reach either nearly all receivers of their component or very
    few users.  A sample of the receivers, one bit each, is enough for the former and moves far
    less than sketches do.  All others are estimated with distinct-count sketches.
    """
    people = numbered(vertices(log))
    pairs = log.select(F.col("sender").alias("src"), F.col("receiver").alias("dst")).where("src <> dst").distinct()
    links = stored(with_numbers(pairs, people))
    sampled = closeness_by_sample(links, sample_words)
    # Whoever a user reaches has no more of the sample within reach, so no link that matters is missing here.
    rest = stored(links.join(sampled.where("not enough").select(F.col("id").alias("src")), "src", "left_semi"))
    found = sampled.where("enough").drop("enough").union(closeness_by_sketch(rest, sketch_bits))
    return people.join(found.withColumnRenamed("id", "number"), "number", "left").select(
        F.col("id").alias("username"), F.coalesce("reached", F.lit(0).cast("long")).alias("reached"),
        F.coalesce("closeness", F.lit(0.0)).alias("closeness"),
    )


def _sample(receivers: DataFrame, words: int) -> DataFrame:
    """[id, new0, new1, ...]: up to 64 * ``words`` receivers of each component, each with a bit of its own."""
    place = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("id"), "id"))
    chosen = receivers.withColumn("place", place).where(F.col("place") <= 64 * words)
    bit, word = F.expr("shiftleft(1L, place % 64)"), F.floor((F.col("place") - 1) / 64)
    none = F.lit(0).cast("long")
    return chosen.select("id", *(F.when(word == i, bit).otherwise(none).alias(f"new{i}") for i in range(words)))


def _ones(words: int, name: str) -> Column:
    """How many bits are set in the columns ``name``0, ``name``1, ..."""
    return sum((F.bit_count(f"{name}{i}") for i in range(words)), F.lit(0).cast("long"))


def closeness_by_sample(links: DataFrame, words: int = SAMPLE_WORDS) -> DataFrame:
    """[id, reached, closeness, enough] of each ``src``, estimated from a sample of its component's receivers.

    Everybody keeps which of the sample they reach, and passes on only what the last step added.
    ``enough`` tells whether the estimates hold; for components no larger than the sample they are exact.
    """
    groups = connected_components(links.select(F.col("src").alias("sender"), F.col("dst").alias("receiver")))
    groups = stored(groups.select(F.col("username").alias("id"), "component"))
    receivers = stored(links.select(F.col("dst").alias("id")).distinct().join(groups, "id"))
    sizes = receivers.groupBy("component").agg(F.count(F.lit(1)).alias("receivers"))
    senders = stored(links.select(F.col("src").alias("id")).distinct())
    none, each = F.lit(0).cast("long"), range(words)

    fresh = stored(_sample(receivers, words))
    known = senders.join(fresh, "id", "left").select(
        "id", *(F.coalesce(f"new{i}", none).alias(f"seen{i}") for i in each), none.alias("hits"), F.lit(0.0).alias("near"),
    )
    step = 0
    while not fresh.isEmpty():
        step += 1
        passed = links.join(fresh.withColumnRenamed("id", "dst"), "dst").groupBy(F.col("src").alias("id")).agg(
            *(F.bit_or(f"new{i}").alias(f"new{i}") for i in each))
        added = known.join(passed, "id", "left").select(
            "id", "hits", "near", *(f"seen{i}" for i in each),
            *(F.coalesce(F.col(f"new{i}").bitwiseAND(F.bitwise_not(f"seen{i}")), none).alias(f"new{i}") for i in each),
        ).withColumn("added", _ones(words, "new"))
        known = stored(added.select(
            "id", (F.col("hits") + F.col("added")).alias("hits"), (F.col("near") + F.col("added") / step).alias("near"), "added",
            *(F.col(f"seen{i}").bitwiseOR(F.col(f"new{i}")).alias(f"seen{i}") for i in each), *(f"new{i}" for i in each),
        ))
        fresh = known.where("added > 0").select("id", *(f"new{i}" for i in each))
        known = known.drop("added", *(f"new{i}" for i in each))
        if step == 1:
            # From now on only senders have something to pass on.
            links = stored(links.join(senders.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    sample = F.least("receivers", F.lit(64 * words))
    return stored(known.join(groups, "id").join(sizes, "component").select(
        "id", F.round(F.col("hits") * F.col("receivers") / sample).cast("long").alias("reached"),
        (F.col("near") * F.col("receivers") / sample).alias("closeness"),
        ((F.col("receivers") == sample) | (_ones(words, "seen") >= ENOUGH * sample)).alias("enough"),
    ))


def closeness_by_sketch(links: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """[id, reached, closeness] of everybody in ``links`` [src, dst], estimated with sketches.

    Everybody keeps a distinct-count sketch of whom they reach within t steps.  For t + 1 it takes
    in the sketches of those they write to, as far as these changed in the step before.  What a
    sketch's estimate gains in step t is the number of users at distance t.  The steps end when
    no estimate grows any more; users still missing then are too few for a sketch to tell.
    """
    users = links.select(F.explode(F.array("src", "dst")).alias("id"))
    alone = users.groupBy("id").agg(F.hll_sketch_agg("id", sketch_bits).alias("sketch"))
    known = stored(alone.select("id", "sketch", F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("closeness"), F.lit(True).alias("changed")))
    step = 0
    while True:
        step += 1
        fresh = known.where("changed").select(F.col("id").alias("dst"), "sketch")
        passed = links.join(fresh, "dst").groupBy(F.col("src").alias("id")).agg(F.hll_union_agg("sketch").alias("more"))
        merged = known.join(passed, "id", "left").withColumn("both", F.when(F.col("more").isNotNull(), F.hll_union("sketch", "more")))
        size = F.coalesce(F.greatest("size", F.hll_sketch_estimate("both")), F.col("size"))
        known = stored(merged.withColumn("grown", size).select(
            "id", F.coalesce("both", "sketch").alias("sketch"), F.col("grown").alias("size"),
            (F.col("closeness") + (F.col("grown") - F.col("size")) / step).alias("closeness"),
            F.coalesce(F.col("both") != F.col("sketch"), F.lit(False)).alias("changed"), (F.col("grown") > F.col("size")).alias("grew"),
        ))
        if known.where("grew").isEmpty():
            return known.select("id", (F.col("size") - 1).alias("reached"), "closeness")
