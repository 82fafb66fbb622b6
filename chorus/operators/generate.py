"""Distributed generation of a synthetic directory and message log.

Rows come from ``spark.range`` and every value is a seeded hash of the row id, so
the output is identical for any partition count and grows linearly with the size
parameters across the whole cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.synthetic import date_from_sequence, prefixed_label, random_int, random_text


def _check_sizes(**sizes) -> None:
    for name, value in sizes.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, got {value!r}")


def generate_directory(spark: SparkSession, users: int = 200, groups: int = 8, seed: int = 1,
                       partitions: int | None = None) -> DataFrame:
    """user_1..user_<users>, each once, in a random group_1..group_<groups> (a group may stay empty)."""
    _check_sizes(users=users, groups=groups)
    ids = spark.range(1, users + 1, numPartitions=partitions)
    return ids.select(
        prefixed_label("group_", random_int(groups, seed, "group", "id")).alias("group"),
        prefixed_label("user_", F.col("id")).alias("username"),
    )


def generate_messages(spark: SparkSession, entries: int = 500, users: int = 200, seed: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Ids 1..entries with independent random sender and receiver, a date and a random text."""
    _check_sizes(entries=entries, users=users)
    ids = spark.range(1, entries + 1, numPartitions=partitions)
    return ids.select(
        F.col("id"),
        prefixed_label("user_", random_int(users, seed, "sender", "id")).alias("sender"),
        prefixed_label("user_", random_int(users, seed, "receiver", "id")).alias("receiver"),
        date_from_sequence("id").alias("date"),
        random_text(seed, F.col("id")).alias("message"),
    )
