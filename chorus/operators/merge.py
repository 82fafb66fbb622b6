"""Upsert of log rows into a table keyed by message id.

A keyed table at ``path`` is a series of numbered writes ``path/v=<n>/id_block=<b>``.  A write holds
every row of the blocks it touches, and a block's rows are those of its newest complete write.  So a
merge never changes files that readers use, and one that stops half-way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chorus.operators.quality import dedupe_log_by_id
from chorus.schemas import LOG_COLUMNS, LOG_SCHEMA
from chorus.sources import versioned

# Ids per partition of a keyed log table: ids rise with arrival, so new rows land in
# the newest blocks and a merge of recent rows rewrites only those.
ID_BLOCK_WIDTH = 10_000_000


def merge_by_id(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """The target after upserting ``incoming`` by id.

    Among incoming rows sharing an id, the one smallest by (date, sender, receiver,
    message) with nulls first wins.  Winners replace every target row with their id
    (a repeated target id collapses to the winner) or are inserted; other target rows
    stay as they are.  Merging the same input twice gives the same table.
    """
    winners = dedupe_log_by_id(incoming.select(*LOG_COLUMNS)).select(*LOG_COLUMNS)
    kept = target.select(*LOG_COLUMNS).join(winners.select("id"), "id", "left_anti").select(*LOG_COLUMNS)
    return kept.unionByName(winners)


def id_block(width: int = ID_BLOCK_WIDTH):
    return F.floor(F.col("id") / F.lit(width)).cast("long")


def _write(rows: DataFrame, path: str) -> None:
    """Add a write to the table, numbered after all earlier ones, unfinished ones included."""
    number = max(versioned.numbered_folders(rows.sparkSession, path, "v="), default=-1) + 1
    rows.write.partitionBy("id_block").parquet(versioned.version_path(path, number))


def write_keyed_table(rows: DataFrame, path: str, width: int = ID_BLOCK_WIDTH) -> None:
    """Create a keyed log table partitioned by id block; a complete table at ``path`` is an error."""
    if versioned.current_version(rows.sparkSession, path) is not None:
        raise FileExistsError(f"there is a table at {path}")
    _write(rows.select(*LOG_COLUMNS, id_block(width).alias("id_block")), path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The table with its partition column."""
    schema = StructType([*LOG_SCHEMA, StructField("id_block", LongType())])
    parts = versioned.newest_parts(spark, path, "id_block")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*parts).select(*schema.names)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).select(*LOG_COLUMNS)


def merge_into_keyed_table(spark: SparkSession, path: str, incoming: DataFrame, width: int = ID_BLOCK_WIDTH) -> None:
    """Upsert ``incoming`` into the table, writing only the id blocks it touches.

    Run one merge at a time.  A merge that stopped can simply be run again.  Older writes of a
    block stay on disk for readers that began before.
    """
    winners = dedupe_log_by_id(incoming.select(*LOG_COLUMNS)).select(*LOG_COLUMNS, id_block(width).alias("id_block"))
    touched = winners.select("id_block").distinct()
    lowest, highest = touched.agg(F.min("id_block"), F.max("id_block")).first()
    if lowest is None:
        return
    # The bounds prune partitions before any file is opened.
    current = _stored(spark, path).where(F.col("id_block").between(lowest, highest)).join(touched, "id_block", "left_semi")
    kept = current.join(winners.select("id"), "id", "left_anti").select(*LOG_COLUMNS, "id_block")
    _write(kept.unionByName(winners), path)
