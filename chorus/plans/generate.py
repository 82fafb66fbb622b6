"""Synthetic tables sized like the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import generate as ops
from chorus.sources.tables import group_directory, message_log


def directory_sizes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """(distinct usernames, distinct groups) of the folder's directory, at least 1 each."""
    row = group_directory(spark, folder).agg(
        F.countDistinct("username").alias("users"), F.countDistinct("group").alias("groups")
    ).first()
    return max(1, int(row["users"])), max(1, int(row["groups"]))


def generate_directory(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """A synthetic directory with as many users and groups as the folder's directory."""
    users, groups = directory_sizes(spark, folder)
    return ops.generate_directory(spark, users, groups, seed)


def generate_messages(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """A synthetic log with as many rows as the folder's log, over the directory's users."""
    users, _ = directory_sizes(spark, folder)
    entries = max(1, message_log(spark, folder).count())
    return ops.generate_messages(spark, entries, users, seed)


_H = "('0x' || substr(md5('1:' || {tag} || ':' || {key}), 1, 8))::BIGINT"
_SIZES = """sizes AS (SELECT greatest(count(DISTINCT username), 1) AS users, greatest(count(DISTINCT "group"), 1) AS groups
           FROM group_directory)"""

GENERATE_DIRECTORY_SQL = f"""
WITH {_SIZES}
SELECT 'group_' || ({_H.format(tag="'group'", key="id")} % groups + 1) AS "group", 'user_' || id AS username
FROM sizes, range(1, (SELECT users FROM sizes) + 1) t(id)
"""

GENERATE_MESSAGES_SQL = f"""
WITH {_SIZES},
n AS (SELECT greatest(count(*), 1) AS entries FROM message_log),
ids AS (SELECT id, users FROM sizes, range(1, (SELECT entries FROM n) + 1) t(id))
SELECT id,
       'user_' || ({_H.format(tag="'sender'", key="id")} % users + 1) AS sender,
       'user_' || ({_H.format(tag="'receiver'", key="id")} % users + 1) AS receiver,
       strftime(DATE '2021-01-25' + CAST(id // 10 AS INTEGER), '%Y-%m-%d') AS date,
       array_to_string(list_transform(range(1, ({_H.format(tag="'len'", key="id")} % 25 + 1) + 1),
           lambda p: substr('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ .?!0123456789',
                            ({_H.format(tag="'chr'", key="id || ':' || p")} % 66 + 1)::INTEGER, 1)), '') AS message
FROM ids
"""
