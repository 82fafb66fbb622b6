"""Parse raw lines of headerless log exports into typed rows, setting bad lines aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions import calendar_date

# The header line some export files start with.
LOG_HEADER_LINE = "id,sender,receiver,date,message"

# An id: 1 to 19 ASCII digits (range is checked separately).
ID_PATTERN = r"^[0-9]{1,19}\z"


def _field(parts, i: int):
    value = F.get(parts, i)
    return F.when(value != "null", value)


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Give every line a status and, for good lines, the typed log fields.

    One trailing carriage return is removed.  Status is the first that applies:
    empty, header, short (fewer than four commas), bad_id (not 1 to 19 digits within
    64-bit range), bad_date (not a real yyyy-MM-dd date), else ok.  Fields split at
    the first four commas, so the message keeps any later commas; the word null
    means null.  Other columns of ``lines`` are carried through.
    """
    text = F.regexp_replace(F.col(line), r"\r\z", "")
    parts = F.split(text, ",", 5)
    raw_id, raw_date = F.get(parts, 0), F.get(parts, 3)
    id_value = F.when(raw_id.rlike(ID_PATTERN), raw_id.try_cast("long"))
    status = (
        F.when(text == "", "empty")
        .when(text == LOG_HEADER_LINE, "header")
        .when(F.size(parts) < 5, "short")
        .when(id_value.isNull(), "bad_id")
        .when(calendar_date(raw_date).isNull(), "bad_date")
        .otherwise("ok")
    )
    ok = F.col("status") == "ok"
    parsed = lines.withColumn("_parts", parts).withColumn("status", status)
    p = F.col("_parts")
    return parsed.select(
        *[c for c in lines.columns if c != line],
        "status",
        F.when(ok, F.get(p, 0).cast("long")).alias("id"),
        F.when(ok, _field(p, 1)).alias("sender"),
        F.when(ok, _field(p, 2)).alias("receiver"),
        F.when(ok, calendar_date(F.get(p, 3))).alias("date"),
        F.when(ok, _field(p, 4)).alias("message"),
    )


def parse_import_lines(import_lines: DataFrame) -> DataFrame:
    """[file, line_no, status, id, sender, receiver, date, message] for every export line."""
    return parse_lines(import_lines.select("file", "line_no", "line")).select(
        "file", "line_no", "status", "id", "sender", "receiver", "date", "message"
    )


def ok_rows(parsed: DataFrame) -> DataFrame:
    """The typed log rows of the good lines."""
    return parsed.where(F.col("status") == "ok").select("id", "sender", "receiver", "date", "message")


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Every other line with its file, line number and reason."""
    return parsed.where(F.col("status") != "ok").select("file", "line_no", "status")


def write_parsed(parsed: DataFrame, log_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Append-free write of the good rows to the log table and the rest to the quarantine."""
    ok_rows(parsed).write.mode(mode).parquet(log_path)
    quarantine_rows(parsed).write.mode(mode).parquet(quarantine_path)
