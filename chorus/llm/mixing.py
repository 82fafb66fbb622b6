"""Mix sources to target weights by capped water-filling.

Each source gets a share of the wanted total by weight.  A source that would have to repeat
more than ``max_epochs`` times is clamped there, and what it cannot take goes to the others
by weight, until none is above its cap.  Sizes are counted in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.locators import ROW, located
from chorus.session import cut_lineage

# A word is a run of anything but these white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
_ORDER_BITS = 12


def weigh_in_turn(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``weight``: ``weights`` in turn over the sources by code point, a null source last.

    Sources are numbered within range partitions and shifted by a table of one row per
    partition, so their number may be large.
    """
    ordered = cut_lineage(
        sources.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("_id", F.monotonically_increasing_id())
    ).withColumns({"_part": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))})
    parts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    turn = ((F.col("_before") + F.col("_place")) % len(weights) + 1).cast("int")
    return ordered.join(F.broadcast(parts), "_part").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ).drop("_id", "_part", "_place", "_before")


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources [source_size, weight]: shares of ``total``, capped at ``max_epochs`` sizes.

    Only sums reach the driver.  If every source is at its cap, less than ``total`` is given out.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        # Water per unit of weight; sources whose cap lies below the level stay clamped.
        at_cap = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.coalesce(F.sum(F.when(at_cap, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~at_cap, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(at_cap, 1)),
        ).first()
        if row[2] == clamped or not row[1]:
            break
        clamped, level = row[2], max(level, (total - row[0]) / row[1])
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def _seeded(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def plan_mix(
    documents: DataFrame, weights: list[float], epochs: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
    doc_id: str = "doc_id", source: str = "source", text: str = "text", order_by: str | None = None,
) -> DataFrame:
    """One row per document: [doc_id, source, size, source_size, target, taken].

    ``epochs`` times all words is shared out by ``weights`` (see ``weigh_in_turn``).  Every
    document is taken as often as its source's target holds the source whole.  The rest is
    filled with documents in a seeded order, and the one at its end gives only the words that
    still fit, so a source's ``taken`` words equal its target to within one word.  No document
    gives more than ``max_epochs`` rounded up times its size.  The order depends on ``order_by``,
    by default the id, and so doesn't change from run to run.  Null and empty texts have size
    0 and give nothing; a null source is a source of its own.
    """
    sized = cut_lineage(documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.col(order_by or doc_id).alias("name"),
    ).withColumn("order", _seeded(seed, "name", "size")).drop("name").withColumn("slot", F.shiftright("order", 64 - _ORDER_BITS)))
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    total = epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = water_fill(cut_lineage(weigh_in_turn(sources, weights)), total, max_epochs)
    # The seeded order is cut into slots; running sums over slots tell which slot holds the
    # end of the partial repetition, and only documents of that slot are summed one by one.
    rest = F.floor(F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size") + 0.5)
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        slots.withColumn("before", F.coalesce(F.sum("slot_size").over(before), F.lit(0)))
        .join(targets.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"),
              F.coalesce(F.concat(F.lit("="), "source"), F.lit("")) == F.col("key"))
        .select(
            "source", "slot", "source_size", "target",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole"),
            F.when(F.col("source_size") > 0, rest - F.col("before")).otherwise(0).alias("left"), "slot_size",
        )
    )
    placed = sized.alias("d").join(slots.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slot") == F.col("s.slot")))
    placed = placed.select("d.doc_id", "d.source", "d.slot", "order", "size", "source_size", "target", "whole", "left", "slot_size")
    at_end = (F.col("left") > 0) & (F.col("left") < F.col("slot_size"))
    running = Window.partitionBy("source", "slot").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.where(at_end).withColumn("left", F.col("left") - F.coalesce(F.sum("size").over(running), F.lit(0)))
    both = placed.where(~at_end).unionByName(ends)
    part = F.least("size", F.greatest("left", F.lit(0)))
    return both.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).cast("long").alias("taken")
    )


def apply_mix(documents: DataFrame, plan: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document once per repetition, numbered from 1 in ``repetition``.

    Documents stay whole: of one that the plan takes in part, the last repetition counts if
    that is at least half of it.  ``plan`` comes from ``plan_mix`` over the same documents,
    whose ids must be unique; see ``mix``.  An existing column ``repetition`` is replaced.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    amounts = plan.where("2 * taken >= size AND size > 0").select(F.struct("doc_id", times.alias("times")).alias("_planned"))
    copies = documents.join(amounts, documents[doc_id] == F.col("_planned.doc_id"))
    return copies.withColumn("repetition", F.explode(F.sequence(F.lit(1), F.col("_planned.times")))).drop("_planned")


def mix(documents: DataFrame, weights: list[float], doc_id: str = "doc_id", **options: object) -> DataFrame:
    """The mixed corpus of ``documents``, among which ids may repeat or be null; ``options`` are those of ``plan_mix``."""
    rows = located(documents, doc_id)
    return apply_mix(rows, plan_mix(rows, weights, doc_id=ROW, order_by=doc_id, **options), doc_id=ROW).drop(ROW)
