"""The log stored as a table partitioned by sending day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chorus.functions import calendar_date
from chorus.schemas import LOG_COLUMNS, LOG_SCHEMA


def with_day(log: DataFrame) -> DataFrame:
    """Add ``day``: the date when ``date`` is a real yyyy-MM-dd day, else null."""
    return log.select(*LOG_COLUMNS, calendar_date("date").alias("day"))


def write_log_by_day(log: DataFrame, path: str) -> None:
    """Write the log partitioned by day; rows without a valid day share the null partition.

    Dynamic partition overwrite replaces only the day partitions present in ``log``,
    so rerunning a load for the same days does not duplicate rows and other days
    are left alone.  The rebalance hint lets adaptive execution gather each day into
    few tasks (few files per day) while splitting a day that holds a large share
    of the rows across several tasks.
    """
    (
        with_day(log)
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_log_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned log read back with its five columns and ``day`` as a date."""
    stored = spark.read.schema(StructType([*LOG_SCHEMA, StructField("day", StringType())])).parquet(path)
    return stored.select(*LOG_COLUMNS, F.col("day").cast("date").alias("day"))
