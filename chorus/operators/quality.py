"""Data-quality checks and repairs of the message log and the group directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions import calendar_date, is_username, normalized_name
from chorus.session import cut_lineage

# Longest message, in Unicode code points, that the source database column holds.
MAX_MESSAGE_CHARS = 256


def log_row_status(log: DataFrame) -> DataFrame:
    """The log with a ``status`` column: the first nominal-format rule each row breaks, else ok."""
    sender, receiver = F.col("sender"), F.col("receiver")
    status = (
        F.when(sender.isNull() | (sender == ""), "no_sender")
        .when(~is_username(sender), "bad_sender")
        .when(receiver.isNull() | ~is_username(receiver), "bad_receiver")
        .when(calendar_date("date").isNull(), "bad_date")
        .when(F.coalesce(F.char_length("message"), F.lit(0)) > MAX_MESSAGE_CHARS, "long_message")
        .otherwise("ok")
    )
    return log.withColumn("status", status)


def count_by_status(tagged: DataFrame) -> DataFrame:
    """Rows per status that occurs."""
    return tagged.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def validate_directory(directory: DataFrame) -> DataFrame:
    """Counts of the six directory problems, always six rows.

    All counts derive from one aggregate of distinct (group, username) pairs with
    their row counts, so the directory is scanned once.
    """
    pairs = directory.groupBy("group", "username").agg(F.count(F.lit(1)).alias("n"))
    g, u = F.col("group"), F.col("username")
    row_issues = pairs.agg(
        F.sum(F.when(g.isNull(), F.col("n")).otherwise(0)).alias("null_group"),
        F.sum(F.when(u.isNull(), F.col("n")).otherwise(0)).alias("null_username"),
        F.sum(F.col("n") - 1).alias("repeated_row"),
        F.sum(F.when(u.isNotNull() & ~is_username(u), F.col("n")).otherwise(0)).alias("bad_username"),
    ).select(F.expr(
        "stack(4, 'null_group', null_group, 'null_username', null_username, "
        "'repeated_row', repeated_row, 'bad_username', bad_username) AS (issue, rows)"
    ))
    multi = (
        pairs.where(g.isNotNull() & u.isNotNull())
        .groupBy("username").agg(F.count(F.lit(1)).alias("groups"))
        .agg(F.count(F.when(F.col("groups") >= 2, True)).alias("rows"))
        .select(F.lit("multi_group_user").alias("issue"), "rows")
    )
    variants = (
        pairs.where(g.isNotNull()).select("group").distinct()
        .groupBy(normalized_name("group").alias("label")).agg(F.count(F.lit(1)).alias("labels"))
        .agg(F.sum(F.when(F.col("labels") >= 2, F.col("labels")).otherwise(0)).alias("rows"))
        .select(F.lit("label_variant").alias("issue"), "rows")
    )
    out = row_issues.unionByName(multi).unionByName(variants)
    return out.select("issue", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def dedupe_log_by_id(log: DataFrame) -> DataFrame:
    """One row per id: the row smallest by (date, sender, receiver, message), nulls first, with copies."""
    kept = F.min(F.struct("date", "sender", "receiver", "message"))
    agg = log.groupBy("id").agg(kept.alias("row"), F.count(F.lit(1)).alias("copies"))
    return agg.select("id", "row.sender", "row.receiver", "row.date", "row.message", F.col("copies").cast("long"))


def duplicate_id_report(log: DataFrame) -> DataFrame:
    """Ids held by two or more rows, with the number of distinct contents (nulls equal)."""
    contents = log.groupBy("id", "sender", "receiver", "date", "message").agg(F.count(F.lit(1)).alias("n"))
    per_id = contents.groupBy("id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("rows") >= 2).select(
        "id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("distinct_rows") > 1).alias("conflict"),
    )


def late_row_report(log: DataFrame) -> DataFrame:
    """Rows dated before the latest date seen at a smaller id, counted by days late.

    The running maximum over id order is computed as a two-level prefix scan: ids are
    range-partitioned into blocks of similar numbers of ids, wherever the ids lie; a window
    inside each block gives the maximum over its earlier ids, and a window over the
    per-block maxima (one row per block) gives the maximum of all earlier blocks.
    """
    dated = log.select("id", calendar_date("date").alias("d")).where(F.col("d").isNotNull())
    per_row = dated.groupBy("id", "d").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("id").agg(F.max("d").alias("dmax"))
    # Materialized, so the blocks stay the same if a task is recomputed.
    per_id = cut_lineage(per_id.repartitionByRange("id").withColumn("block", F.spark_partition_id()))
    inside = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    per_id = per_id.withColumn("prior_in_block", F.max("dmax").over(inside))
    block_max = per_id.groupBy("block").agg(F.max("dmax").alias("bmax"))
    earlier_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_prior = block_max.select("block", F.max("bmax").over(earlier_blocks).alias("prior_blocks"))
    seen = per_id.join(block_prior, "block").select(
        "id", F.greatest("prior_in_block", "prior_blocks").alias("seen_max")
    )
    late = per_row.join(seen, "id").select(F.datediff("seen_max", "d").alias("lateness_days"), "n")
    return (
        late.where(F.col("lateness_days") > 0)
        .groupBy("lateness_days")
        .agg(F.sum("n").cast("long").alias("rows"))
        .select(F.col("lateness_days").cast("int"), "rows")
    )


def unknown_senders(log: DataFrame, directory: DataFrame) -> DataFrame:
    """Senders equal to no directory username, with counts and whether a near-miss spelling exists."""
    counts = log.where(F.col("sender").isNotNull()).groupBy("sender").agg(F.count(F.lit(1)).alias("messages"))
    usernames = directory.select(F.col("username").alias("sender")).where(F.col("sender").isNotNull()).distinct()
    unknown = counts.join(usernames, "sender", "left_anti")
    loose = directory.select(normalized_name("username").alias("loose")).where(F.col("loose").isNotNull()).distinct()
    flagged = unknown.join(loose, normalized_name("sender") == F.col("loose"), "left")
    return flagged.select("sender", F.col("messages").cast("long"), F.col("loose").isNotNull().alias("near_miss"))


def clean_directory(directory: DataFrame) -> DataFrame:
    """Distinct (group, username) pairs with both values present, compared exactly."""
    return (
        directory.select("group", "username")
        .where(F.col("group").isNotNull() & F.col("username").isNotNull())
        .distinct()
    )


def group_member_overlap(directory: DataFrame) -> DataFrame:
    """Pairs of groups sharing members: shared count and Jaccard ratio.

    Pairs are formed per user from that user's groups only, so the work grows with
    the memberships of multi-group users, not with the square of a group's size.
    """
    members = clean_directory(directory)
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    a = members.select(F.col("group").alias("group_a"), "username")
    b = members.select(F.col("group").alias("group_b"), "username")
    shared = (
        a.join(b, "username").where(F.col("group_a") < F.col("group_b"))
        .groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select(F.col("group").alias("group_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("group").alias("group_b"), F.col("size").alias("size_b"))
    out = shared.join(sa, "group_a").join(sb, "group_b")
    return out.select(
        "group_a", "group_b", F.col("shared").cast("long"),
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
    )
