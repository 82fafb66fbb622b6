"""Restore log rows from raw export lines, rejoining messages that line breaks spread out.

Whether a line starts a record shows in the line itself; which record a later line belongs
to depends on the lines above it.  One file may be as long as all others together, so its
lines are scanned by many tasks, and each hands its last record on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions import calendar_date
from chorus.operators.scans import lay_out, running
from chorus.session import stored
from chorus.sources.import_lines import ID_PATTERN, LOG_HEADER_LINE

FIELDS = ["id", "sender", "receiver", "date", "message"]


def classified_lines(lines: DataFrame) -> DataFrame:
    """[file, line_no, text, fields, id, starts] of all lines but empty ones and headers.

    ``text`` lacks one trailing carriage return.  A line starts a record if it begins with an
    id or has a real date as fourth of at least five fields.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    rows = lines.select("file", "line_no", text.alias("text")).where((F.col("text") != "") & (F.col("text") != LOG_HEADER_LINE))
    fields = F.split("text", ",", 5)
    first = F.get("fields", F.lit(0))
    dated = (F.size("fields") == 5) & calendar_date(F.get("fields", F.lit(3))).isNotNull()
    return rows.withColumn("fields", fields).withColumn("id", F.when(first.rlike(ID_PATTERN), first.try_cast("long"))).withColumn(
        "starts", F.col("id").isNotNull() | dated
    )


def restore_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of export lines [file, line_no, line].

    ``rows`` is [file, line_no, id, sender, receiver, date, message], one per record whose
    first line has an id and all fields; ``line_no`` is that line's.  Lines that follow belong
    to its message, each after a line feed.  The first four commas separate the fields, and
    the word null means null.  ``quarantine`` is [file, line_no, reason, line] with every line
    of a ``damaged`` record, and lines ``before`` the first record of their file.
    """
    found = classified_lines(lines)
    # Only numbers go through the scan; texts of first lines stay where they are.
    marks = lay_out(found.select("file", "line_no", "starts"), ["file"], ["line_no"])
    start = F.when(F.col("starts"), F.col("line_no"))
    above = running(marks, ["file"], start=("max", start)).where("NOT starts").select("file", "line_no", "start")
    later = stored(found.where("NOT starts").select("file", "line_no", "text").join(above, ["file", "line_no"]))
    added = later.where("start IS NOT NULL").groupBy("file", F.col("start").alias("line_no")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))), lambda l: l["text"]), "\n").alias("added")
    )
    whole = F.col("id").isNotNull() & (F.size("fields") == 5)
    records = found.where("starts")
    field = lambda i: F.get("fields", F.lit(i))
    present = lambda value: F.when(value != "null", value)
    rows = records.where(whole).join(added, ["file", "line_no"], "left").select(
        "file", "line_no", "id", *[present(field(i)).alias(FIELDS[i]) for i in (1, 2, 3)],
        present(F.concat_ws("\n", field(4), "added")).alias("message"),
    )
    damaged = records.where(~whole).select("file", "line_no", "text")
    tails = later.join(damaged.select("file", F.col("line_no").alias("start")), ["file", "start"], "left_semi")
    reason = lambda df, name: df.select("file", "line_no", F.lit(name).alias("reason"), F.col("text").alias("line"))
    return rows, reason(damaged, "damaged").unionByName(reason(tails, "damaged")).unionByName(reason(later.where("start IS NULL"), "before"))
