"""Compare two tables as multisets of whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(expected: DataFrame, received: DataFrame) -> DataFrame:
    """Every whole-row tuple whose count differs between the two tables.

    ``side`` is ``missing`` when the expected table holds the tuple more often and
    ``extra`` when the received one does; ``n`` is the difference.  Both tables are
    tagged and aggregated in one shuffle keyed by the whole row (nulls group
    together), so no join is needed.  Names and types must match exactly.
    """
    e_schema = [(f.name, f.dataType) for f in expected.schema.fields]
    r_schema = [(f.name, f.dataType) for f in received.schema.fields]
    if e_schema != r_schema:
        raise ValueError(f"schemas differ: expected {e_schema}, received {r_schema}")
    columns = [name for name, _ in e_schema]
    tagged = received.withColumn("_w", F.lit(1)).unionByName(expected.withColumn("_w", F.lit(-1)))
    diff = tagged.groupBy(*columns).agg(F.sum("_w").alias("_d")).where(F.col("_d") != 0)
    return diff.select(
        F.when(F.col("_d") > 0, "extra").otherwise("missing").alias("side"),
        *columns,
        F.abs("_d").cast("long").alias("n"),
    )
