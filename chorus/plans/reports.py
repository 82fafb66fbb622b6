"""Group reports over a folder holding message_log and group_directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import activity
from chorus.operators import reports as ops
from chorus.sources.tables import group_directory, message_log

# The SQL below states each report for tests; it uses these shared pieces: per-sender counts, valid calendar
# days of the log, distinct memberships and the exact half-up two-decimal mean.
_SENT = "sent AS (SELECT sender, count(*) AS n FROM message_log GROUP BY sender)"
_DAYS = (
    "days AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d FROM message_log)"
)
_MEMBERS = 'members AS (SELECT DISTINCT "group", username FROM group_directory WHERE username IS NOT NULL)'


def _mean(total: str, rows: str) -> str:
    return f"CAST((200 * ({total}) + ({rows})) // (2 * ({rows})) AS DOUBLE) / 100"


SILENT_MEMBERS_SQL = f"""
WITH {_MEMBERS}
SELECT "group", username FROM members m
WHERE NOT EXISTS (SELECT 1 FROM message_log l WHERE l.sender = m.username)
"""

GROUP_ACTIVITY_SUMMARY_SQL = f"""
WITH {_SENT},
pm AS (SELECT "group", username, count(*) AS row_n FROM group_directory GROUP BY ALL),
j AS (SELECT pm.*, coalesce(n, 0) AS c FROM pm LEFT JOIN sent ON username = sender)
SELECT "group", sum(row_n)::BIGINT AS member_rows, count(username)::BIGINT AS members,
       count(*) FILTER (WHERE username IS NOT NULL AND c > 0)::BIGINT AS active_members,
       coalesce(sum(c) FILTER (WHERE username IS NOT NULL), 0)::BIGINT AS messages,
       CASE WHEN count(username) > 0
            THEN 1 - (count(*) FILTER (WHERE username IS NOT NULL AND c > 0))::DOUBLE / count(username) END AS silent_share
FROM j GROUP BY "group"
"""

MESSAGES_PER_USER_ROLLUP_SQL = f"""
WITH {_SENT},
mc AS (SELECT d."group", coalesce(n, 0) AS c FROM group_directory d LEFT JOIN sent ON d.username = sent.sender)
SELECT 'group' AS level, "group", count(*)::BIGINT AS member_rows, sum(c)::BIGINT AS messages,
       {_mean("sum(c)", "count(*)")} AS messages_per_user
FROM mc GROUP BY "group"
UNION ALL
SELECT 'all', NULL, count(*)::BIGINT, sum(c)::BIGINT, {_mean("sum(c)", "count(*)")} FROM mc
"""

MESSAGES_RECEIVED_PER_USER_SQL = f"""
WITH got AS (SELECT receiver, count(*) AS n FROM message_log GROUP BY receiver)
SELECT d."group", {_mean("sum(coalesce(n, 0))", "count(*)")} AS messages_received_per_user
FROM group_directory d LEFT JOIN got ON d.username = got.receiver
GROUP BY d."group" ORDER BY d."group" NULLS FIRST
"""

INTRA_GROUP_MESSAGES_PER_USER_SQL = f"""
WITH {_MEMBERS},
rows AS (SELECT m."group", l.sender, l.receiver FROM members m JOIN message_log l ON l.sender = m.username),
tag AS (SELECT r."group", r.sender, m2.username IS NOT NULL AS inside
        FROM rows r LEFT JOIN members m2 ON m2."group" IS NOT DISTINCT FROM r."group" AND m2.username = r.receiver),
per AS (SELECT "group", sender, count(*) AS total, count(*) FILTER (WHERE inside) AS within FROM tag GROUP BY ALL),
share AS (SELECT "group", sum(total) AS total, sum(total - within) AS outside FROM per GROUP BY ALL),
val AS (SELECT d."group", {_mean("sum(coalesce(p.within, 0))", "count(*)")} AS intra_messages_per_user
        FROM group_directory d LEFT JOIN per p ON p."group" IS NOT DISTINCT FROM d."group" AND p.sender = d.username
        GROUP BY d."group")
SELECT v."group", v.intra_messages_per_user,
       CASE WHEN s.total > 0 THEN s.outside::DOUBLE / s.total END AS outside_share
FROM val v LEFT JOIN share s ON s."group" IS NOT DISTINCT FROM v."group"
ORDER BY v."group" NULLS FIRST
"""

GROUP_TO_GROUP_MATRIX_SQL = f"""
WITH {_MEMBERS}
SELECT a."group" AS sender_group, b."group" AS receiver_group, count(*)::BIGINT AS messages
FROM message_log l JOIN members a ON l.sender = a.username JOIN members b ON l.receiver = b.username
GROUP BY ALL
"""

TOP_SENDERS_PER_GROUP_SQL = f"""
WITH {_MEMBERS},
sent AS (SELECT sender, count(*) AS n FROM message_log WHERE sender IS NOT NULL GROUP BY sender),
r AS (SELECT m."group", row_number() OVER (PARTITION BY m."group" ORDER BY n DESC, m.username) AS rank,
             m.username, n AS messages
      FROM members m JOIN sent ON sent.sender = m.username)
SELECT "group", rank::INT AS rank, username, messages::BIGINT AS messages FROM r WHERE rank <= 10
"""

DAILY_MESSAGE_COUNTS_SQL = """
SELECT date, count(*)::BIGINT AS messages, count(DISTINCT sender)::BIGINT AS senders,
       count(DISTINCT receiver)::BIGINT AS receivers
FROM message_log GROUP BY date
"""

SENDER_RECEIVER_PAIRS_SQL = """
WITH p AS (SELECT sender, receiver, count(*) AS n FROM message_log
           WHERE sender IS NOT NULL AND receiver IS NOT NULL GROUP BY ALL)
SELECT a.sender, a.receiver, a.n::BIGINT AS messages, coalesce(b.n, 0)::BIGINT AS replies
FROM p a LEFT JOIN p b ON a.sender = b.receiver AND a.receiver = b.sender
"""

MEMBER_ACTIVITY_PERCENTILES_SQL = f"""
WITH {_SENT},
v AS (SELECT d."group", coalesce(n, 0) AS c FROM group_directory d LEFT JOIN sent ON d.username = sent.sender),
r AS (SELECT "group", c, row_number() OVER (PARTITION BY "group" ORDER BY c) AS pos,
             count(*) OVER (PARTITION BY "group") AS cnt FROM v)
SELECT "group", max(c) FILTER (WHERE pos = ceil(cnt * 50 / 100))::BIGINT AS p50,
       max(c) FILTER (WHERE pos = ceil(cnt * 90 / 100))::BIGINT AS p90, max(c)::BIGINT AS max
FROM r GROUP BY "group"
"""

MESSAGE_LENGTH_BY_GROUP_SQL = f"""
WITH {_MEMBERS}
SELECT m."group", count(*)::BIGINT AS messages, count(l.message)::BIGINT AS with_text,
       avg(length(l.message)) AS avg_chars, max(length(l.message))::INT AS max_chars
FROM members m JOIN message_log l ON l.sender = m.username
GROUP BY m."group"
"""

MEMBER_ACTIVITY_SPAN_SQL = f"""
WITH {_DAYS}
SELECT sender AS username, count(*)::BIGINT AS messages, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d)::BIGINT AS active_days
FROM days WHERE sender IN (SELECT username FROM group_directory WHERE username IS NOT NULL)
GROUP BY sender
"""

WEEKLY_ACTIVE_MEMBERS_SQL = f"""
WITH {_DAYS}, {_MEMBERS}
SELECT m."group", date_trunc('week', d)::DATE AS week_start, count(DISTINCT m.username)::BIGINT AS active_members
FROM days JOIN members m ON days.sender = m.username
WHERE d IS NOT NULL GROUP BY ALL
"""

NEW_SENDERS_BY_DATE_SQL = f"""
WITH {_DAYS},
f AS (SELECT sender, min(d) AS first FROM days WHERE sender IS NOT NULL AND d IS NOT NULL GROUP BY sender)
SELECT first AS date, count(*)::BIGINT AS new_senders FROM f GROUP BY first
"""

GROUP_ACTIVITY_RANK_SQL = f"""
WITH {_SENT},
r AS (SELECT d."group", {_mean("sum(coalesce(n, 0))", "count(*)")} AS messages_per_user
      FROM group_directory d LEFT JOIN sent ON d.username = sent.sender GROUP BY d."group")
SELECT "group", messages_per_user, dense_rank() OVER (ORDER BY messages_per_user DESC)::INT AS rank FROM r
"""


def _by_period_sql(period_expr: str, name: str, source: str) -> str:
    return f"""
WITH {_DAYS},
v AS (SELECT sender, {period_expr} AS {name} FROM {source}),
periods AS (SELECT DISTINCT {name} FROM v WHERE {name} IS NOT NULL),
g AS (SELECT "group", count(*) AS rows FROM group_directory GROUP BY "group"),
s AS (SELECT d."group", v.{name}, count(*) AS n FROM group_directory d JOIN v ON v.sender = d.username
      WHERE v.{name} IS NOT NULL GROUP BY ALL)
SELECT g."group", periods.{name}, {_mean("coalesce(s.n, 0)", "g.rows")} AS messages_per_user
FROM g CROSS JOIN periods
LEFT JOIN s ON s."group" IS NOT DISTINCT FROM g."group" AND s.{name} = periods.{name}
"""


MESSAGES_PER_USER_BY_DATE_SQL = _by_period_sql("date", "date", "message_log")
MESSAGES_PER_USER_BY_MONTH_SQL = _by_period_sql("strftime(d, '%Y-%m')", "month", "days")

REPORT_CHANGE_SINCE_CUTOFF_SQL = f"""
WITH {_DAYS},
c AS (SELECT sender, count(*) AS all_n, count(*) FILTER (WHERE d < DATE '2021-07-01') AS before_n
      FROM days GROUP BY sender),
x AS (SELECT g."group", {_mean("sum(coalesce(before_n, 0))", "count(*)")} AS before,
             {_mean("sum(coalesce(all_n, 0))", "count(*)")} AS after
      FROM group_directory g LEFT JOIN c ON c.sender = g.username GROUP BY g."group")
SELECT "group", before, after, round(after - before, 2) AS change FROM x
"""

_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

NORMALIZED_MESSAGES_PER_USER_SQL = f"""
WITH m AS (SELECT DISTINCT "group", {_NORM.format("username")} AS u FROM group_directory
           WHERE username IS NOT NULL AND {_NORM.format("username")} <> ''),
s AS (SELECT {_NORM.format("sender")} AS u, count(*) AS n FROM message_log WHERE sender IS NOT NULL GROUP BY 1)
SELECT m."group", {_mean("sum(coalesce(s.n, 0))", "count(*)")} AS messages_per_user
FROM m LEFT JOIN s ON s.u = m.u
GROUP BY m."group" ORDER BY m."group" NULLS FIRST
"""


def _tables(spark: SparkSession, folder: str):
    return message_log(spark, folder), group_directory(spark, folder)


def silent_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each group who never sent a message."""
    return ops.silent_members(*_tables(spark, folder))


def group_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: membership size, active and silent members, and their messages."""
    return ops.group_activity_summary(*_tables(spark, folder))


def messages_per_user_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The group report with member and message totals plus a whole-directory row."""
    return ops.messages_per_user_rollup(*_tables(spark, folder))


def messages_received_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Average messages received per directory member, per group."""
    return ops.messages_received_per_user(*_tables(spark, folder))


def intra_group_messages_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Average messages a member sent to members of the same group, and the share sent outside."""
    return ops.intra_group_messages_per_user(*_tables(spark, folder))


def group_to_group_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts from members of each group to members of each group."""
    return ops.group_to_group_matrix(*_tables(spark, folder))


def top_senders_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active senders of each group."""
    return ops.top_senders_per_group(*_tables(spark, folder))


def daily_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct correspondents per log date."""
    return ops.daily_message_counts(message_log(spark, folder))


def sender_receiver_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts per ordered pair of correspondents with the reverse count."""
    return ops.sender_receiver_pairs(message_log(spark, folder))


def member_activity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 90th percentile and maximum of messages per member, per group."""
    return ops.member_activity_percentiles(*_tables(spark, folder))


def message_length_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per group, how many messages its members sent and their length in characters."""
    return ops.message_length_by_group(*_tables(spark, folder))


def member_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sending day, active days and messages of each sending member."""
    return ops.member_activity_span(*_tables(spark, folder))


def weekly_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members of each group who sent in each calendar week."""
    return ops.weekly_active_members(*_tables(spark, folder))


def new_senders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """How many senders send for the first time on each day."""
    return ops.new_senders_by_date(message_log(spark, folder))


def group_activity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Groups ranked by average messages per member, most active first."""
    return ops.group_activity_rank(activity.messages_per_user(*_tables(spark, folder)))


def messages_per_user_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The group report for each date text of the log, zero where a group sent nothing."""
    from pyspark.sql import functions as F

    return ops.messages_per_user_by_period(*_tables(spark, folder), F.col("date"), "date")


def messages_per_user_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The group report for each calendar month of the valid log dates."""
    from pyspark.sql import functions as F

    from chorus.functions import calendar_date

    month = F.date_format(calendar_date("date"), "yyyy-MM")
    return ops.messages_per_user_by_period(*_tables(spark, folder), month, "month")


def report_change_since_cutoff(spark: SparkSession, folder: str, cutoff: str = "2021-07-01") -> DataFrame:
    """Each group's report before a cutoff day and on the whole log, with the change."""
    return ops.report_change_since_cutoff(*_tables(spark, folder), cutoff)


def normalized_messages_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The group report with trimmed, lower-cased names and each membership once."""
    return ops.normalized_messages_per_user(*_tables(spark, folder))


SENDER_STREAKS_SQL = f"""
WITH {_DAYS},
d AS (SELECT DISTINCT sender, d AS day FROM days WHERE d IS NOT NULL AND sender IS NOT NULL
      AND sender IN (SELECT username FROM group_directory WHERE username IS NOT NULL)),
r AS (SELECT sender, day, day - CAST(row_number() OVER (PARTITION BY sender ORDER BY day) AS INTEGER) AS island FROM d),
runs AS (SELECT sender, island, count(*) AS length, min(day) AS start FROM r GROUP BY ALL),
best AS (SELECT sender, length, start, row_number() OVER (PARTITION BY sender ORDER BY length DESC, start) AS k,
                sum(length) OVER (PARTITION BY sender) AS active_days FROM runs)
SELECT sender AS username, length::INT AS longest_streak, start AS streak_start, active_days::BIGINT AS active_days
FROM best WHERE k = 1
"""

GROUP_CHURN_BY_MONTH_SQL = f"""
WITH {_DAYS}, {_MEMBERS},
months AS (SELECT DISTINCT date_trunc('month', d)::DATE AS month FROM days WHERE d IS NOT NULL),
a AS (SELECT DISTINCT m."group", m.username, date_trunc('month', days.d)::DATE AS month
      FROM days JOIN members m ON days.sender = m.username WHERE days.d IS NOT NULL),
p AS (SELECT "group", username, (month + INTERVAL 1 MONTH)::DATE AS month FROM a),
j AS (SELECT coalesce(a.month, p.month) AS month, CASE WHEN a.username IS NOT NULL THEN a."group" ELSE p."group" END AS "group",
             a.username IS NOT NULL AS now, p.username IS NOT NULL AS before
      FROM a FULL JOIN p ON a."group" IS NOT DISTINCT FROM p."group" AND a.username = p.username AND a.month = p.month)
SELECT "group", strftime(month, '%Y-%m') AS month,
       count(*) FILTER (WHERE now)::BIGINT AS active_members,
       count(*) FILTER (WHERE now AND before)::BIGINT AS retained,
       count(*) FILTER (WHERE NOT now AND before)::BIGINT AS lost,
       count(*) FILTER (WHERE now AND NOT before)::BIGINT AS gained
FROM j WHERE month IN (SELECT month FROM months) GROUP BY ALL
"""


def sender_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each sending member's longest run of consecutive active days."""
    return ops.sender_streaks(*_tables(spark, folder))


def group_churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and month: members active, retained, lost and gained against the previous month."""
    return ops.group_churn_by_month(*_tables(spark, folder))


REPLY_PAIRS_BY_DAY_SQL = f"""
WITH {_DAYS}, {_MEMBERS},
v AS (SELECT sender, receiver, d FROM days WHERE sender IS NOT NULL AND receiver IS NOT NULL AND d IS NOT NULL),
t AS (SELECT v.sender, v.d, EXISTS (SELECT 1 FROM v r WHERE r.sender = v.receiver AND r.receiver = v.sender
                                     AND (r.d = v.d OR r.d = v.d + 1)) AS answered FROM v)
SELECT m."group", t.d AS date, count(*)::BIGINT AS messages, count(*) FILTER (WHERE answered)::BIGINT AS answered
FROM t JOIN members m ON m.username = t.sender GROUP BY ALL
"""

CROSS_GROUP_BRIDGES_SQL = """
WITH p AS (SELECT DISTINCT sender AS u, receiver AS v FROM message_log
           WHERE sender IS NOT NULL AND receiver IS NOT NULL AND sender <> receiver
           UNION SELECT DISTINCT receiver, sender FROM message_log
           WHERE sender IS NOT NULL AND receiver IS NOT NULL AND sender <> receiver),
g AS (SELECT DISTINCT username AS v, "group" FROM group_directory WHERE username IS NOT NULL AND "group" IS NOT NULL)
SELECT u AS username, count(DISTINCT p.v)::BIGINT AS correspondents, count(DISTINCT g."group")::BIGINT AS groups_reached
FROM p LEFT JOIN g ON g.v = p.v GROUP BY u
"""


REPLY_LATENCY_BY_GROUP_SQL = f"""
WITH {_DAYS}, {_MEMBERS},
v AS (SELECT sender, receiver, d FROM days WHERE sender IS NOT NULL AND receiver IS NOT NULL AND d IS NOT NULL),
t AS (SELECT v.sender, (SELECT min(r.d) FROM v r WHERE r.sender = v.receiver AND r.receiver = v.sender AND r.d >= v.d)
             - v.d AS latency FROM v),
g AS (SELECT m."group", t.latency FROM t JOIN members m ON m.username = t.sender),
ranked AS (SELECT "group", latency, row_number() OVER (PARTITION BY "group" ORDER BY latency) AS rn,
                  count(*) OVER (PARTITION BY "group") AS c FROM g WHERE latency IS NOT NULL),
med AS (SELECT "group", latency AS median FROM ranked WHERE rn = CAST(ceil(c / 2.0) AS BIGINT)),
agg AS (SELECT "group", count(*) AS messages, count(latency) AS answered, sum(latency) AS days, max(latency) AS mx
        FROM g GROUP BY "group")
SELECT agg."group", messages::BIGINT AS messages, answered::BIGINT AS answered,
       {_mean("messages - answered", "messages")} AS unanswered_share,
       CASE WHEN answered > 0 THEN {_mean("days", "greatest(answered, 1)")} END AS mean_latency_days,
       med.median::BIGINT AS median_latency_days, mx::BIGINT AS max_latency_days
FROM agg LEFT JOIN med ON med."group" IS NOT DISTINCT FROM agg."group"
"""


def reply_pairs_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender group and day: messages and those answered by their receiver that day or the next."""
    return ops.reply_pairs_by_day(*_tables(spark, folder))


def cross_group_bridges(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: distinct correspondents and the number of groups they span."""
    return ops.cross_group_bridges(*_tables(spark, folder))


def reply_latency_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender group: messages, answered, share never answered and reply latency in days."""
    return ops.reply_latency_by_group(*_tables(spark, folder))


PAIR_RECIPROCITY_BY_GROUP_SQL = f"""
WITH {_MEMBERS},
p AS (SELECT DISTINCT sender, receiver FROM message_log WHERE sender <> receiver)
SELECT m."group", count(*)::BIGINT AS pairs, count(q.sender)::BIGINT AS reciprocated, count(q.sender) / count(*) AS reciprocated_share
FROM p JOIN members m ON m.username = p.sender LEFT JOIN p q ON q.sender = p.receiver AND q.receiver = p.sender
GROUP BY m."group"
"""

GROUP_KEYWORDS_SQL = rf"""
WITH {_MEMBERS},
l AS (SELECT row_number() OVER () AS r, sender, message FROM message_log),
w AS (SELECT DISTINCT r, sender, lower(unnest(regexp_extract_all(message, '[\p{{L}}\p{{Nd}}]+'))) AS word FROM l),
everything AS (SELECT word, count(*) AS k FROM w GROUP BY word),
sizes AS (SELECT "group", count(*) AS n, (SELECT count(*) FROM l) - count(*) AS m FROM l JOIN members ON username = sender GROUP BY "group"),
c AS (SELECT "group", word, count(*) AS a FROM w JOIN members ON username = sender GROUP BY ALL),
j AS (SELECT c."group", word, a, k - a AS b, n, m, k / (n + m) AS rate
      FROM c JOIN everything USING (word) JOIN sizes s ON s."group" IS NOT DISTINCT FROM c."group"),
scored AS (SELECT *, 2 * (a * ln(a / (n * rate)) + CASE WHEN b > 0 THEN b * ln(b / (m * rate)) ELSE 0 END) AS score
           FROM j WHERE m > 0 AND a / n > b / m)
SELECT "group", (row_number() OVER (PARTITION BY "group" ORDER BY score DESC, word))::INT AS rank, word, a::BIGINT AS messages, score
FROM scored QUALIFY rank <= 10
"""


def pair_reciprocity_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender group: correspondent pairs and the share in which the other side wrote back."""
    return ops.pair_reciprocity_by_group(*_tables(spark, folder))


def group_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: the ten words most characteristic of its members' messages."""
    return ops.group_keywords(*_tables(spark, folder))
