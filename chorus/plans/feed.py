"""Jobs over a folder holding message_feed, the messages with their time of sending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import breaks, conversations
from chorus.operators import chain_letters as letters
from chorus.sources.tables import group_directory, message_feed

CONVERSATION_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT *, least(sender, receiver) AS user_a, greatest(sender, receiver) AS user_b
           FROM message_feed WHERE sent_ms IS NOT NULL AND sender <> receiver),
g AS (SELECT *, sent_ms - lag(sent_ms) OVER (PARTITION BY user_a, user_b ORDER BY sent_ms) AS gap FROM m),
s AS (SELECT *, max(CASE WHEN gap IS NULL OR gap > 1800000 THEN sent_ms END)
                OVER (PARTITION BY user_a, user_b ORDER BY sent_ms) AS started_ms FROM g),
o AS (SELECT user_a, user_b, started_ms, max(sent_ms) AS ended_ms, count(*) AS messages,
             min(CASE WHEN sent_ms = started_ms THEN sender END) AS opened_by FROM s GROUP BY ALL)
SELECT user_a, user_b, started_ms, ended_ms, messages, opened_by,
       (SELECT min(s.sent_ms) FROM s WHERE s.user_a = o.user_a AND s.user_b = o.user_b
          AND s.started_ms = o.started_ms AND s.sender <> o.opened_by) - started_ms AS answer_ms
FROM o
"""


def conversation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations between each two users: who opened them and how long the first answer took."""
    return conversations.conversation_sessions(message_feed(spark, folder))


def group_activity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between the days on which a group's message volume changed for good."""
    return breaks.group_activity_breaks(message_feed(spark, folder), group_directory(spark, folder))


def chain_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that several users sent on, with the number of senders and the first time."""
    return letters.chain_letters(message_feed(spark, folder))
