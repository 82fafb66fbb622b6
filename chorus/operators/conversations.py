"""Exchanges between two users: conversations, and messages left without an answer.

Two users may write a large part of all messages, so their exchange is scanned by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.scans import lay_out, running

PAUSE_MS = 30 * 60 * 1000
PATIENCE_MS = 24 * 60 * 60 * 1000
PAIR = ["user_a", "user_b"]


def messages_between_users(feed: DataFrame) -> DataFrame:
    """Distinct rows with a time and two different users; repeated rows are redeliveries."""
    return feed.where("sent_ms IS NOT NULL AND sender <> receiver").distinct()


def _moments(messages: DataFrame) -> DataFrame:
    """[user_a, user_b, sent_ms, from_a, from_b]: messages each way per pair of users and millisecond."""
    pairs = messages.select(F.least("sender", "receiver").alias("user_a"), F.greatest("sender", "receiver").alias("user_b"), "sent_ms", "sender")
    return pairs.groupBy(*PAIR, "sent_ms").agg(F.count_if(F.col("sender") == F.col("user_a")).alias("from_a"), F.count_if(F.col("sender") == F.col("user_b")).alias("from_b"))


def conversation_sessions(feed: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """[user_a, user_b, started_ms, ended_ms, messages, opened_by, answer_ms], one row per conversation.

    A message sent more than ``pause_ms`` after the one before it, in either direction, begins
    a new conversation.  ``answer_ms`` is the time until the other user's first message, null if
    there is none.  If both wrote in the first millisecond, ``user_a`` opened it.
    """
    laid = lay_out(_moments(messages_between_users(feed)), PAIR, ["sent_ms"])
    after = running(laid, PAIR, inclusive=False, last=("max", F.col("sent_ms")))
    begins = F.when(F.col("last").isNull() | (F.col("sent_ms") - F.col("last") > pause_ms), F.col("sent_ms"))
    parts = running(after, PAIR, started_ms=("max", begins)).groupBy(*PAIR, "started_ms").agg(
        F.max("sent_ms").alias("ended_ms"), F.sum(F.col("from_a") + F.col("from_b")).alias("messages"),
        F.min(F.when(F.col("from_a") > 0, F.col("sent_ms"))).alias("a_first"), F.min(F.when(F.col("from_b") > 0, F.col("sent_ms"))).alias("b_first"),
    )
    return parts.select(
        *PAIR, "started_ms", "ended_ms", "messages",
        F.when(F.col("a_first") == F.col("started_ms"), F.col("user_a")).otherwise(F.col("user_b")).alias("opened_by"),
        # Null if one of them is; the first message of the two is the conversation's start.
        (F.abs(F.col("a_first") - F.col("b_first"))).alias("answer_ms"),
    )


def unanswered_messages(messages: DataFrame, patience_ms: int = PATIENCE_MS) -> DataFrame:
    """Those of ``messages`` whose receiver sent nothing back later, but within ``patience_ms``.

    ``messages`` has distinct rows as from ``messages_between_users``, with any further columns.
    """
    # From the last moment to the first, so what was seen before is what came later.
    laid = lay_out(_moments(messages).withColumn("back", -F.col("sent_ms")), PAIR, ["back"])
    later = running(laid, PAIR, inclusive=False, a_next=("max", F.when(F.col("from_a") > 0, F.col("back"))), b_next=("max", F.when(F.col("from_b") > 0, F.col("back"))))
    waited = lambda answer: F.coalesce(-F.col(answer) - F.col("sent_ms") > patience_ms, F.lit(True))
    left = later.where((F.col("from_a") > 0) & waited("b_next")).select(F.col("user_a").alias("sender"), F.col("user_b").alias("receiver"), "sent_ms").unionByName(
        later.where((F.col("from_b") > 0) & waited("a_next")).select(F.col("user_b").alias("sender"), F.col("user_a").alias("receiver"), "sent_ms")
    )
    return messages.join(left, ["sender", "receiver", "sent_ms"], "left_semi")
