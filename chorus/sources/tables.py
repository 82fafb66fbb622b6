"""Load the project's tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chorus.schemas import DIRECTORY_SCHEMA, FEED_SCHEMA, IMPORT_LINES_SCHEMA, LOG_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan.

    With a known ``schema`` no job is spent inferring it from the file footers.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    """The message log: id bigint, sender, receiver, date, message strings."""
    return read_table(spark, folder, "message_log", LOG_SCHEMA)


def group_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The membership list: group, username strings."""
    return read_table(spark, folder, "group_directory", DIRECTORY_SCHEMA)


def import_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of earlier CSV exports of the log: file, line_no, line."""
    return read_table(spark, folder, "import_lines", IMPORT_LINES_SCHEMA)


def message_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with their time of sending: feed_id, sent_ms bigint, sender, receiver, message strings."""
    return read_table(spark, folder, "message_feed", FEED_SCHEMA)
