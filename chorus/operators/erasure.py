"""Erase people from stored tables on request."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.sources import versioned


def _plain(name: Column) -> Column:
    """The name without white space around it, in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def _is_one_of(column: str, names: list[str]) -> Column:
    return F.coalesce(_plain(F.col(column)).isin(*[_plain(F.lit(n)) for n in names]), F.lit(False))


def erase_from_log(log: DataFrame, names: list[str]) -> DataFrame:
    """The log without messages sent by ``names``; as receivers they become null."""
    return log.where(~_is_one_of("sender", names)).withColumn("receiver", F.when(~_is_one_of("receiver", names), F.col("receiver")))


def erase_users(spark: SparkSession, log_table: str, directory_table: str, usernames: Iterable[str]) -> None:
    """Rewrite both versioned tables without ``usernames``, however they are cased or padded.

    Each table gets a new version that readers see once it is complete, so a stop leaves it
    wholly as before or wholly erased, and a rerun completes the job.  A table without a
    match gets no new version.  Earlier versions still hold the people: remove those folders
    when no reader uses them any more.
    """
    names = list(usernames)
    log, directory = versioned.read_current(spark, log_table), versioned.read_current(spark, directory_table)
    if not names:
        return
    if not log.where(_is_one_of("sender", names) | _is_one_of("receiver", names)).isEmpty():
        versioned.write_version(erase_from_log(log, names), log_table, versioned.current_version(spark, log_table) + 1)
    if not directory.where(_is_one_of("username", names)).isEmpty():
        kept = directory.where(~_is_one_of("username", names))
        versioned.write_version(kept, directory_table, versioned.current_version(spark, directory_table) + 1)
