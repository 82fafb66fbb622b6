"""Running aggregates in which a long group is spread over many tasks.

A window partitioned by a group handles all of its rows in one task.  Here rows are dealt out
in order instead, so a group may span several partitions; each partition aggregates its own
run, and what a group has gathered before a partition begins is carried into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.session import stored

# monotonically_increasing_id() keeps the partition index above this many low bits.
_PLACE_BITS = 33

# For each kind: the aggregate, and how the part before joins what follows.
KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a.bitwiseXOR(b), a, b)),
}


def lay_out(df: DataFrame, group: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` stored in order of ``group`` and ``order``, with ``_at``: numbers that rise in this order.

    Spark picks the number of partitions by size unless one is given.
    """
    keys = [*group, *order]
    return stored(df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))


def running(laid: DataFrame, group: list[str], inclusive: bool = True, **columns: tuple[str, Column]) -> DataFrame:
    """``laid`` with one more column for each of ``columns``, given as (kind, expression).

    Its value is the aggregate over the rows of the group up to this one, or, unless
    ``inclusive``, over those before it (null for the first).  ``laid`` comes from
    ``lay_out`` with the same ``group``, whose nulls are values like any other; further columns
    may have been added since.  Null expressions don't count.
    """
    rows = laid.withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    upto = Window.partitionBy("_part", *group).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    here = rows.withColumns({name: KINDS[kind][0](value).over(upto) for name, (kind, value) in columns.items()})
    # Only a partition's first and last group can be cut, so few rows per partition are left.
    totals = rows.groupBy("_part", *group).agg(*[KINDS[kind][0](value).alias(name) for name, (kind, value) in columns.items()])
    cut = totals.withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy(*group))).where("_parts > 1")
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.broadcast(cut.select(
        F.col("_part").alias("_into"), F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group)]).alias("_group"),
        F.struct(*[KINDS[kind][0](name).over(before).alias(name) for name, (kind, _) in columns.items()]).alias("_carried"),
    ))
    same = (F.col("_part") == F.col("_into")) & F.struct(*[F.col(c).alias(f"g{i}") for i, c in enumerate(group)]).eqNullSafe(F.col("_group"))
    merged = {name: KINDS[kind][1](F.col("_carried")[name], F.col(name)) for name, (kind, _) in columns.items()}
    return here.join(carried, same, "left").withColumns(merged).drop("_part", "_into", "_group", "_carried")
