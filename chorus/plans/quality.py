"""Data-quality jobs over a folder holding message_log and group_directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import quality as ops
from chorus.session import new_path
from chorus.sources import csv_files
from chorus.sources.tables import group_directory, message_log

_DAYS = (
    "days AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d FROM message_log)"
)
_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

VALIDATE_LOG_ROWS_SQL = f"""
WITH {_DAYS}
SELECT CASE WHEN sender IS NULL OR sender = '' THEN 'no_sender'
            WHEN NOT regexp_full_match(sender, 'user_[0-9]+') THEN 'bad_sender'
            WHEN receiver IS NULL OR NOT regexp_full_match(receiver, 'user_[0-9]+') THEN 'bad_receiver'
            WHEN d IS NULL THEN 'bad_date'
            WHEN coalesce(length(message), 0) > 256 THEN 'long_message'
            ELSE 'ok' END AS status,
       count(*)::BIGINT AS rows
FROM days GROUP BY 1
"""

VALIDATE_DIRECTORY_SQL = f"""
WITH p AS (SELECT "group", username, count(*) AS n FROM group_directory GROUP BY ALL)
SELECT 'null_group' AS issue, coalesce(sum(n) FILTER (WHERE "group" IS NULL), 0)::BIGINT AS rows FROM p
UNION ALL SELECT 'null_username', coalesce(sum(n) FILTER (WHERE username IS NULL), 0)::BIGINT FROM p
UNION ALL SELECT 'repeated_row', coalesce(sum(n - 1), 0)::BIGINT FROM p
UNION ALL SELECT 'bad_username', coalesce(sum(n) FILTER (WHERE username IS NOT NULL
                 AND NOT regexp_full_match(username, 'user_[0-9]+')), 0)::BIGINT FROM p
UNION ALL SELECT 'multi_group_user', count(*)::BIGINT FROM (
    SELECT username FROM p WHERE username IS NOT NULL AND "group" IS NOT NULL
    GROUP BY username HAVING count(DISTINCT "group") >= 2)
UNION ALL SELECT 'label_variant', coalesce(sum(k), 0)::BIGINT FROM (
    SELECT count(*) AS k FROM (SELECT DISTINCT "group" FROM p WHERE "group" IS NOT NULL)
    GROUP BY {_NORM.format('"group"')} HAVING count(*) >= 2)
"""

DEDUPE_LOG_BY_ID_SQL = """
SELECT id, sender, receiver, date, message, copies::BIGINT AS copies
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY date NULLS FIRST, sender NULLS FIRST,
                                   receiver NULLS FIRST, message NULLS FIRST) AS k,
             count(*) OVER (PARTITION BY id) AS copies
      FROM message_log)
WHERE k = 1
"""

DUPLICATE_ID_REPORT_SQL = """
WITH c AS (SELECT id, sender, receiver, date, message, count(*) AS n FROM message_log GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, count(*) > 1 AS conflict
FROM c GROUP BY id HAVING sum(n) >= 2
"""

LATE_ROW_REPORT_SQL = f"""
WITH {_DAYS},
v AS (SELECT id, d FROM days WHERE d IS NOT NULL),
per_id AS (SELECT id, max(d) AS dmax FROM v GROUP BY id),
seen AS (SELECT id, max(dmax) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM per_id)
SELECT (m - d)::INT AS lateness_days, count(*)::BIGINT AS rows
FROM v JOIN seen USING (id) WHERE m - d > 0 GROUP BY 1
"""

UNKNOWN_SENDERS_SQL = f"""
WITH c AS (SELECT sender, count(*) AS messages FROM message_log WHERE sender IS NOT NULL GROUP BY sender),
u AS (SELECT DISTINCT username FROM group_directory WHERE username IS NOT NULL),
loose AS (SELECT DISTINCT {_NORM.format("username")} AS l FROM group_directory WHERE username IS NOT NULL)
SELECT sender, messages::BIGINT AS messages,
       EXISTS (SELECT 1 FROM loose WHERE l = {_NORM.format("sender")}) AS near_miss
FROM c WHERE sender NOT IN (SELECT username FROM u)
"""

CLEAN_DIRECTORY_SQL = """
SELECT DISTINCT "group", username FROM group_directory WHERE "group" IS NOT NULL AND username IS NOT NULL
"""

GROUP_MEMBER_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT "group", username FROM group_directory WHERE "group" IS NOT NULL AND username IS NOT NULL),
s AS (SELECT "group", count(*) AS size FROM m GROUP BY ALL),
sh AS (SELECT a."group" AS group_a, b."group" AS group_b, count(*) AS shared
       FROM m a JOIN m b ON a.username = b.username AND a."group" < b."group" GROUP BY ALL)
SELECT group_a, group_b, shared::BIGINT AS shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM sh JOIN s sa ON sa."group" = group_a JOIN s sb ON sb."group" = group_b
"""


def validate_log_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tag every log row with its format status and count rows per status.

    Writes the tagged log once, partitioned by status: ``status=ok`` is the clean log
    table and the other partitions are the quarantine, each row with its status.  The
    counts are then read from the written table (only its partition column).
    """
    out = out or new_path(spark, "validated_log")
    tagged = ops.log_row_status(message_log(spark, folder))
    tagged.write.mode("errorifexists").partitionBy("status").parquet(out)
    # An empty log leaves no file to take a schema from.
    return ops.count_by_status(spark.read.schema(tagged.schema).parquet(out).select("status"))


def validate_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of directory quality problems by kind."""
    return ops.validate_directory(group_directory(spark, folder))


def dedupe_log_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One log row per message id with the number of copies collapsed."""
    return ops.dedupe_log_by_id(message_log(spark, folder))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids occurring more than once, telling exact copies from conflicting rows."""
    return ops.duplicate_id_report(message_log(spark, folder))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arriving rows counted by days late."""
    return ops.late_row_report(message_log(spark, folder))


def unknown_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Senders matching no directory username, with counts and near-miss flags."""
    return ops.unknown_senders(message_log(spark, folder), group_directory(spark, folder))


def clean_directory(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean membership list as header CSV and return it read back."""
    out = out or new_path(spark, "clean_directory")
    csv_files.write_header_csv(ops.clean_directory(group_directory(spark, folder)), out)
    return csv_files.read_directory_file(spark, out)


def group_member_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of groups sharing members with the shared count and Jaccard ratio."""
    return ops.group_member_overlap(group_directory(spark, folder))
