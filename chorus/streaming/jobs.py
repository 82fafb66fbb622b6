"""Streaming maintenance of the reports and tables.

Sources are folders that files land in (Parquet log batches, or raw export text
files); each query keeps its progress in a checkpoint location, so a stopped job
restarts where it left off.  Jobs whose sink is a keyed table use ``foreachBatch``
and write the table as version ``batch_id + 1`` computed from version ``batch_id``:
a batch replayed after a failure recomputes the same version from the same input,
so no row is counted twice or skipped.  Per-sender totals, which grow with the
number of senders, are kept in Spark's state store instead, and each batch writes
only the senders it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions import calendar_date, ratio_half_up
from chorus.operators.activity import count_by_sender, group_order
from chorus.operators.reports import memberships
from chorus.schemas import LOG_SCHEMA
from chorus.sources import versioned
from chorus.sources.import_lines import ok_rows, parse_lines


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The message log as a stream of Parquet files landing in ``path``."""
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- group report kept current --------------------------------------------------

def _report(state: DataFrame) -> DataFrame:
    return state.select("group", ratio_half_up("messages", "member_rows").alias("messages_per_user")).orderBy(group_order())


def messages_per_user_stream(stream: DataFrame, directory: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep per-group message totals current; the report is ``current_report(table)``.

    Version 0 of the table holds every group with its directory row count and zero
    messages; each batch adds the messages its rows give each group (a sender's
    count once per directory row of that sender).
    """
    spark = stream.sparkSession
    members = directory.select("group", "username")
    if versioned.current_version(spark, table) is None:
        start = members.groupBy("group").agg(
            F.count(F.lit(1)).alias("member_rows"), F.lit(0).cast("long").alias("messages")
        )
        versioned.write_version(start, table, 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = spark.read.parquet(versioned.version_path(table, batch_id))
        sent = count_by_sender(batch.select("sender"))
        delta = members.join(sent, F.col("username") == F.col("sender")).groupBy("group").agg(
            F.sum("count").alias("added")
        )
        nxt = prev.join(delta.withColumnRenamed("group", "d_group"), F.col("group").eqNullSafe(F.col("d_group")), "left")
        nxt = nxt.select("group", "member_rows", (F.col("messages") + F.coalesce("added", F.lit(0))).cast("long").alias("messages"))
        versioned.write_version(nxt, table, batch_id + 1)

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_report(spark: SparkSession, table: str) -> DataFrame:
    """The group report from the latest version of the totals table."""
    return _report(versioned.read_current(spark, table))


# --- alerts for unknown senders ---------------------------------------------------

def unknown_sender_alerts(stream: DataFrame, directory: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append every row whose sender is null, empty or no directory username to a Parquet table.

    Each batch checks its distinct senders against the directory, so a very active sender
    is looked up once, and writes its alerts to ``out/batch=<id>``, replaced on a replay.
    """
    usernames = directory.select(F.col("username").alias("known")).where(F.col("known").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        senders = batch.select(F.col("sender").alias("unknown")).distinct()
        unknown = senders.join(usernames, (F.col("unknown") == F.col("known")) & (F.col("unknown") != ""), "left_anti")
        alerts = batch.join(unknown, F.col("sender").eqNullSafe(F.col("unknown")), "left_semi")
        alerts.select("id", "sender", "receiver", "date").write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.parquet(out).select("id", "sender", "receiver", "date")


# --- export file ingestion ----------------------------------------------------------

def read_export_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Lines of the export files landing in ``landing``: [file, block, line].

    A long file is read by many tasks; ``block`` is the byte at which a task's part begins.
    """
    return (
        spark.readStream.format("text").option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    )


def numbered_lines(rows: DataFrame, placed: DataFrame) -> DataFrame:
    """``rows`` with ``line_no``, counted from 1 in each file, in place of ``block`` and ``at``.

    ``placed`` has all lines [file, block, at, ...]; ``at`` rises by one from line to line of a block.
    """
    blocks = placed.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.coalesce(F.sum("lines").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("file", "block", (before + 1 - F.col("first")).alias("shift"))
    return rows.join(starts, ["file", "block"]).withColumn("line_no", F.col("at") + F.col("shift")).drop("block", "at", "shift")


def ingest_export_files(lines: DataFrame, log_table: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Parse landing files; append good rows to the log table and bad lines to the quarantine.

    Each batch writes into its own ``batch=<id>`` folder of both tables (replaced on a
    replay), so every file is applied exactly once and a file is visible whole or not at all.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch.withColumn("at", F.monotonically_increasing_id())).persist()
        ok_rows(parsed).write.mode("overwrite").parquet(f"{log_table.rstrip('/')}/batch={batch_id}")
        numbered_lines(parsed.where(F.col("status") != "ok").select("file", "block", "at", "status"), parsed).select(
            "file", "line_no", "status"
        ).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        parsed.unpersist()

    return lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# --- keyed per-sender counts ----------------------------------------------------------

SENDER_COUNTS_SCHEMA = "sender string, messages bigint, last_date date"
# Batches between two folded copies of the table, so a read opens at most so many folders.
FOLD_EVERY = 20


def member_count_upsert(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Upsert per-sender message counts and latest valid day as the log streams in.

    The running totals are a streaming aggregation: Spark's state store keeps one row
    per sender, partitioned by sender across the executors and checkpointed with the
    query, and each batch emits only the senders whose totals it changed (update
    mode; partial aggregation before the shuffle absorbs a very active sender).
    Those rows are written as ``table/batch=<id>``, replaced if the batch is replayed,
    so a restart neither repeats nor skips a batch.  A batch costs what it changes,
    not the size of the table; every ``FOLD_EVERY`` batches the latest rows are folded
    into ``table/base=<id>``, and ``current_sender_counts`` reads on from there.
    """
    totals = stream.where(F.col("sender").isNotNull()).groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.max(calendar_date("date")).alias("last_date")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        root = table.rstrip("/")
        batch.select("sender", F.col("messages").cast("long"), "last_date", F.lit(batch_id).cast("long").alias("batch_id")).write.mode(
            "overwrite"
        ).parquet(f"{root}/batch={batch_id}")
        if batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            _latest_counts(stream.sparkSession, root, batch_id).write.mode("overwrite").parquet(f"{root}/base={batch_id}")

    return (
        totals.writeStream.outputMode("update").foreachBatch(apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _count_folders(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The newest folded copy (older than batch ``before``) and the batches after it."""
    bases = [b for b in versioned.completed_folders(spark, root, "base=") if before is None or b < before]
    folded = bases[-1] if bases else -1
    later = [f"{root}/batch={b}" for b in versioned.completed_folders(spark, root, "batch=") if b > folded]
    return ([f"{root}/base={folded}"] if bases else []) + later


def _latest_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Per sender, the row of the latest batch that changed it, with that batch's id."""
    schema = SENDER_COUNTS_SCHEMA + ", batch_id bigint"
    folders = _count_folders(spark, root, before)
    if not folders:
        return spark.createDataFrame([], schema)
    latest = spark.read.schema(schema).parquet(*folders).groupBy("sender").agg(
        F.max_by(F.struct("messages", "last_date", "batch_id"), "batch_id").alias("r")
    )
    return latest.select("sender", "r.*")


def current_sender_counts(spark: SparkSession, table: str) -> DataFrame:
    """The per-sender table: for each sender, its row from the latest completed batch."""
    return _latest_counts(spark, table.rstrip("/")).drop("batch_id")


# --- daily counts with a watermark -----------------------------------------------------

def daily_counts_with_watermark(stream: DataFrame, directory: DataFrame, out: str, checkpoint: str,
                                lateness: str = "3 days") -> StreamingQuery:
    """Per (group, day) message counts, each day closed once the watermark passes it.

    Event time is the row's valid date; rows arriving more than ``lateness`` behind
    the latest day seen are dropped, and a closed day is appended exactly once.
    """
    # Days are UTC midnights throughout, whatever the session's time zone.
    midnight = F.timestamp_seconds(F.unix_date(calendar_date("date")).cast("long") * 86400)
    timed = stream.select("id", "sender", midnight.alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    # One row per sender and day meets the directory, however many messages they wrote.
    per_sender = timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 day"), "sender").agg(F.count(F.lit(1)).alias("n"))
    counted = (
        per_sender.join(memberships(directory), F.col("sender") == F.col("username"))
        .groupBy("window", "group")
        .agg(F.sum("n").alias("messages"))
        .select("group", F.date_from_unix_date((F.unix_seconds("window.start") / 86400).cast("int")).alias("day"), "messages")
    )
    return (
        counted.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
