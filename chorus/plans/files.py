"""Jobs that read and write files: reports as CSV, parsed exports, day-partitioned and merged logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import activity, erasure, pseudonyms
from chorus.operators.merge import merge_into_keyed_table, read_keyed_table, write_keyed_table
from chorus.session import new_path
from chorus.sources import csv_files, export_records, import_lines as lines, partitioned, versioned
from chorus.sources.tables import group_directory, import_lines, message_log

USAGE = "usage: csv_report_job <log folder> <directory csv> <output folder>"


def csv_report_job(spark: SparkSession, args: list[str]) -> DataFrame:
    """The report job from files to files.

    ``args``: a folder of headerless log CSV files, a directory CSV with a header and a
    new output folder.  Fewer than three arguments is an error; the output folder must
    not exist.  Returns the written report read back.
    """
    if len(args) < 3:
        raise ValueError(USAGE)
    log_dir, directory_file, out = args[0], args[1], args[2]
    log = csv_files.read_log_files(spark, log_dir)
    directory = csv_files.read_directory_file(spark, directory_file)
    csv_files.write_report_csv(activity.messages_per_user(log, directory), out)
    return csv_files.read_report_csv(spark, out)


def write_report_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the group report of the tables to a new CSV folder and return it read back."""
    out = out or new_path(spark, "report")
    report = activity.messages_per_user(message_log(spark, folder), group_directory(spark, folder))
    csv_files.write_report_csv(report, out)
    return csv_files.read_report_csv(spark, out)


def parse_import_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse export lines; write good rows to a log table and bad lines to a quarantine.

    Returns every line with its status and typed fields.
    """
    out = out or new_path(spark, "parsed_import")
    parsed = lines.parse_import_lines(import_lines(spark, folder))
    lines.write_parsed(parsed, f"{out}/log", f"{out}/quarantine")
    return parsed


def restore_log_from_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild log rows from export lines, with messages that span several lines.

    Writes the rows to a log table and all other lines to a quarantine with file and line
    number, and returns the table read back.
    """
    out = out or new_path(spark, "restored_log")
    rows, quarantine = export_records.restore_records(import_lines(spark, folder))
    rows.write.parquet(f"{out}/log")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/log")


def write_log_by_date(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the log partitioned by sending day and return the table read back."""
    out = out or new_path(spark, "log_by_day")
    partitioned.write_log_by_day(message_log(spark, folder), out)
    return partitioned.read_log_by_day(spark, out)


def merge_log_into_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the message log by id into a table that starts as the parsed export rows.

    The table is partitioned by id block: only the blocks holding incoming ids are written
    anew, and merging the same input again changes nothing.
    """
    table = table or new_path(spark, "log_table")
    if versioned.current_version(spark, table) is None:
        start = lines.ok_rows(lines.parse_import_lines(import_lines(spark, folder)))
        write_keyed_table(start.withColumn("date", F.date_format("date", "yyyy-MM-dd")), table)
    merge_into_keyed_table(spark, table, message_log(spark, folder))
    return read_keyed_table(spark, table)

_VALID = "regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL"

PARSE_IMPORT_LINES_SQL = f"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS t FROM import_lines),
p AS (SELECT *, regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', ['a', 'b', 'c', 'd', 'e']) AS f FROM l),
s AS (SELECT *, CASE WHEN t = '' THEN 'empty'
                     WHEN t = 'id,sender,receiver,date,message' THEN 'header'
                     WHEN length(t) - length(replace(t, ',', '')) < 4 THEN 'short'
                     WHEN NOT regexp_full_match(f.a, '[0-9]{{1,19}}') OR try_cast(f.a AS BIGINT) IS NULL THEN 'bad_id'
                     WHEN NOT ({_VALID.format("f.d")}) THEN 'bad_date'
                     ELSE 'ok' END AS status FROM p)
SELECT file, line_no, status,
       CASE WHEN status = 'ok' THEN try_cast(f.a AS BIGINT) END AS id,
       CASE WHEN status = 'ok' AND f.b <> 'null' THEN f.b END AS sender,
       CASE WHEN status = 'ok' AND f.c <> 'null' THEN f.c END AS receiver,
       CASE WHEN status = 'ok' THEN try_strptime(f.d, '%Y-%m-%d')::DATE END AS date,
       CASE WHEN status = 'ok' AND f.e <> 'null' THEN f.e END AS message
FROM s
"""

WRITE_REPORT_CSV_SQL = """
WITH sent AS (SELECT sender, count(*) AS n FROM message_log GROUP BY sender)
SELECT d."group",
       CAST((200 * sum(coalesce(n, 0)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS messages_per_user
FROM group_directory d LEFT JOIN sent ON d.username = sent.sender
GROUP BY d."group" ORDER BY d."group" NULLS FIRST
"""

WRITE_LOG_BY_DATE_SQL = f"""
SELECT id, sender, receiver, date, message,
       CASE WHEN {_VALID.format("date")} THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
FROM message_log
"""

MERGE_LOG_INTO_TABLE_SQL = f"""
WITH parsed AS ({PARSE_IMPORT_LINES_SQL}),
target AS (SELECT id, sender, receiver, strftime(date, '%Y-%m-%d') AS date, message FROM parsed WHERE status = 'ok'),
winners AS (SELECT id, sender, receiver, date, message FROM (
              SELECT *, row_number() OVER (PARTITION BY id ORDER BY date NULLS FIRST, sender NULLS FIRST,
                                           receiver NULLS FIRST, message NULLS FIRST) AS k FROM message_log)
            WHERE k = 1)
SELECT * FROM target WHERE id NOT IN (SELECT id FROM winners)
UNION ALL SELECT * FROM winners
"""


def erase_users_from_log(spark: SparkSession, folder: str, usernames: tuple[str, ...] = ("user_3", "user_7")) -> DataFrame:
    """Store log and directory, erase ``usernames`` from both and return the stored log."""
    log_table, directory_table = new_path(spark, "stored_log"), new_path(spark, "stored_directory")
    versioned.write_version(message_log(spark, folder), log_table, 0)
    versioned.write_version(group_directory(spark, folder), directory_table, 0)
    erasure.erase_users(spark, log_table, directory_table, usernames)
    return versioned.read_current(spark, log_table)


def pseudonymize_log(spark: SparkSession, folder: str, secret: str, out: str | None = None) -> DataFrame:
    """Write copies of log and directory that hide who is who, and return the log copy read back.

    The new folder ``out`` holds them as ``message_log.parquet`` and ``group_directory.parquet``, so all
    jobs over the tables run on it too.  The secret is not written.
    """
    out = out or new_path(spark, "pseudonymized")
    pseudonyms.pseudonymize_log(message_log(spark, folder), secret).write.parquet(f"{out}/message_log.parquet")
    pseudonyms.pseudonymize_directory(group_directory(spark, folder), secret).write.parquet(f"{out}/group_directory.parquet")
    return message_log(spark, out)


RESTORE_LOG_FROM_EXPORTS_SQL = f"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS t FROM import_lines),
p AS (SELECT *, regexp_extract(t, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', ['a', 'b', 'c', 'd', 'e']) AS f,
             length(t) - length(replace(t, ',', '')) >= 4 AS whole,
             CASE WHEN regexp_full_match(split_part(t, ',', 1), '[0-9]{{1,19}}') THEN try_cast(split_part(t, ',', 1) AS BIGINT) END AS id
      FROM l WHERE t <> '' AND t <> 'id,sender,receiver,date,message'),
s AS (SELECT *, id IS NOT NULL OR (whole AND coalesce({_VALID.format("f.d")}, false)) AS starts FROM p),
r AS (SELECT *, max(CASE WHEN starts THEN line_no END) OVER (PARTITION BY file ORDER BY line_no) AS start FROM s),
g AS (SELECT file, start, string_agg(CASE WHEN starts THEN f.e ELSE t END, chr(10) ORDER BY line_no) AS message FROM r GROUP BY file, start)
SELECT r.file, r.line_no, r.id, nullif(f.b, 'null') AS sender, nullif(f.c, 'null') AS receiver, nullif(f.d, 'null') AS date,
       nullif(g.message, 'null') AS message
FROM r JOIN g ON g.file = r.file AND g.start = r.line_no WHERE starts AND whole AND r.id IS NOT NULL
"""
