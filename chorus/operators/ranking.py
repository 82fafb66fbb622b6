"""Global ranks computed without moving every row into one task.

A window with an ``orderBy`` and no ``partitionBy`` sorts the whole input in a single
task.  The dense rank here sorts only the distinct values, range-partitioned across
tasks; each task numbers its own run of values, and a table with one row per task
gives the offset that turns those positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.session import cut_lineage

# monotonically_increasing_id() keeps the partition index above this many low bits
# and the position within the partition below them.
_POSITION_BITS = 33


def dense_rank_desc(df: DataFrame, column: str, rank: str = "rank") -> DataFrame:
    """``df`` with ``rank``: the dense rank of ``column``, largest value first.

    Equal values share a rank and the next distinct value takes the next integer;
    nulls come after every value, as in ``dense_rank() OVER (ORDER BY column DESC)``.
    The numbered distinct values are materialized in the shared checkpoint folder, so
    the positions cannot change if a task is recomputed.
    """
    values = df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ordered = values.repartitionByRange(F.col("_v").desc()).sortWithinPartitions(F.col("_v").desc())
    numbered = cut_lineage(ordered.select("_v", F.monotonically_increasing_id().alias("_id")))
    numbered = numbered.select(
        "_v",
        F.shiftright("_id", _POSITION_BITS).alias("_part"),
        (F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)) + 1).alias("_pos"),
    )
    # One row per non-empty partition (so this window is over a partition count, not
    # the data): the values before a partition are the sum over earlier ones.
    sizes = numbered.groupBy("_part").agg(F.max("_pos").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
    )
    ranks = numbered.join(F.broadcast(offsets), "_part").select(
        F.col("_v"), (F.col("_offset") + F.col("_pos")).cast("int").alias(rank)
    )
    # Nulls rank after every value: one more than the number of distinct values.
    null_rank = sizes.select((F.coalesce(F.sum("_n"), F.lit(0)) + 1).cast("int")).scalar()
    out = df.join(ranks, df[column] == ranks["_v"], "left")
    return out.select(*[df[c] for c in df.columns], F.coalesce(ranks[rank], null_rank).alias(rank))
