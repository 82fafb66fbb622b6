"""Alarms for messages that nobody answered in time, kept right while messages stream in.

Messages arrive late and more than once, so an answer can still withdraw an old alarm.  Time is cut
into blocks as long as the patience: a message can only answer one of its own block or the block
before.  Each batch therefore adds its messages to the store and judges just these blocks anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.operators.conversations import PATIENCE_MS, messages_between_users, unanswered_messages
from chorus.schemas import FEED_SCHEMA
from chorus.sources import versioned

ALARM_COLUMNS = ["feed_id", "sent_ms", "sender", "receiver"]
# Rows differ in their text too, of which a digest is enough.
_STORED = "feed_id bigint, sent_ms bigint, sender string, receiver string, digest string, block bigint, batch bigint"


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The message feed as a stream of Parquet files landing in ``path``."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _by_time(rows: DataFrame) -> DataFrame:
    """Ranges of time, so that a block is few files and yet a busy one is written by several tasks."""
    return rows.repartitionByRange("block", "sent_ms")


def _stored_blocks(spark: SparkSession, store: str, blocks: set[int]) -> DataFrame:
    there = blocks & set(versioned.numbered_folders(spark, store, "block="))
    return spark.read.schema(_STORED).option("basePath", store).parquet(*[f"{store}/block={b}" for b in sorted(there)])


def unanswered_message_alarms(stream: DataFrame, store: str, table: str, checkpoint: str, patience_ms: int = PATIENCE_MS) -> StreamingQuery:
    """Keep alarms for unanswered messages current; ``open_alarms`` reads them.

    Messages are stored in ``store/block=<b>/batch=<id>`` and judged blocks in
    ``table/v=<id>/block=<b>``.  A replayed batch writes the same folders again, so a restart
    neither loses nor repeats an alarm.
    """
    spark, store = stream.sparkSession, store.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = messages_between_users(batch.select("feed_id", "sent_ms", "sender", "receiver", F.sha2("message", 256).alias("digest")))
        block = F.floor(F.col("sent_ms") / patience_ms).cast("long")
        rows = known.withColumns({"block": block, "batch": F.lit(batch_id).cast("long")}).persist()
        # One number per stretch of time, so this list stays short.
        arrived = {r["block"] for r in rows.select("block").distinct().collect()}
        if arrived:
            _by_time(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "batch").parquet(store)
            judged = arrived | {b - 1 for b in arrived}
            messages = _stored_blocks(spark, store, judged | {b + 1 for b in judged}).drop("batch").distinct()
            left = unanswered_messages(messages, patience_ms).where(F.col("block").isin(judged)).select(*ALARM_COLUMNS, "block")
            # A row without a message keeps a block in this version when all its alarms are withdrawn.
            kept = spark.createDataFrame([(None, None, None, None, b) for b in judged], left.schema)
            _by_time(left.unionByName(kept)).write.mode("overwrite").partitionBy("block").parquet(versioned.version_path(table, batch_id))
        rows.unpersist()

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def open_alarms(spark: SparkSession, store: str, table: str, patience_ms: int = PATIENCE_MS) -> DataFrame:
    """[feed_id, sent_ms, sender, receiver] of messages unanswered for ``patience_ms`` at the time of the latest one."""
    blocks = versioned.numbered_folders(spark, store, "block=")
    if not blocks:
        return spark.createDataFrame([], FEED_SCHEMA).select(*ALARM_COLUMNS)
    latest = _stored_blocks(spark, store.rstrip("/"), {blocks[-1]}).agg(F.max("sent_ms")).first()[0]
    judged = spark.read.schema(FEED_SCHEMA).option("basePath", table).parquet(*versioned.newest_parts(spark, table, "block"))
    return judged.where(F.col("sent_ms") <= latest - patience_ms).select(*ALARM_COLUMNS)
