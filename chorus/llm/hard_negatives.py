"""Mine hard negatives: for each anchor and positive, rows that come close to the positive but have another label.

A negative may score at most a share of its positive's score.  An anchor's positives
therefore set several upper limits, which split the scores into slots that don't overlap.
Tasks keep the best few rows of each slot; the rows at or below a limit are those of its slot
and of all lower ones, so merging the slots from the lowest up answers every positive.

Anchors and rows meet in cells, each with a bounded number of both, and are compared there
by matrix products.  No cell grows with the data, a label or a group of equal vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.session import stored

POSITIVES, NEGATIVES = 5, 3
# Least and largest score of a negative, in hundredths of its positive's score.
BAND = (50, 95)
# Components are compared in steps of 1/256.
SCALE = 256
# Most rows and anchors of a cell, and how many anchors are compared at once.
CELL_ROWS, CELL_ANCHORS, BLOCK = 1 << 14, 1 << 12, 64


def usable_vectors(embeddings: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """[vec_id, label, vector] of rows with a label and only finite components, in whole steps."""
    values = F.col(vector).cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & values.isNotNull() & good).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
        F.transform(values, lambda x: F.floor(x * SCALE).cast("long")).alias("vector"),
    )


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, exact as long as they fit in 64 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def best_of_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` largest allowed scores of each row; of equal ones, those further left."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, np.iinfo(np.int64).min)
        edge = np.partition(masked, -k, axis=1)[:, -k, None]
        above, level = allowed & (masked > edge), allowed & (masked == edge)
        allowed = above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))
    return np.nonzero(allowed)


def best_per_slot(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """[anchor, slot, place, score, vec_id]: the ``k`` best rows for each slot of each anchor.

    ``anchors`` has [anchor, vec_id, label, vector, upper]: limits in descending order.  Slot
    s (from 1) holds the scores at or below limit s and above limit s + 1.  ``rows`` has
    [vec_id, label, vector]; only vectors of equal length are compared, and only those with
    the anchor's label (never the anchor itself), or only those with another.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    # Small tables still give every core a few cells.
    parts = n_anchors // CELL_ANCHORS + 1
    stripes = max(n_rows // CELL_ROWS + 1, min(n_rows // 1024 + 1, 2 * rows.sparkSession.sparkContext.defaultParallelism))
    spread = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = anchors.withColumns({"width": F.size("vector"), "part": spread(parts, "anchor")}).withColumn("stripe", every(stripes))
    right = rows.withColumns({"width": F.size("vector"), "stripe": spread(stripes, "vec_id", "vector")}).withColumn("part", every(parts))
    schema = "anchor long, slot int, score long, vec_id long"

    def compare(near: pa.Table, far: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 4]
        if near.num_rows and far.num_rows:
            far = far.sort_by("vec_id")
            ids, labels, vectors = far["vec_id"].to_numpy(), far["label"].to_numpy(), _matrix(far["vector"])
            for start in range(0, near.num_rows, BLOCK):
                some = near.slice(start, BLOCK)
                scores = inner_products(_matrix(some["vector"]), vectors)
                alike = some["label"].to_numpy()[:, None] == labels
                allowed = alike & (some["vec_id"].to_numpy()[:, None] != ids) if same_label else ~alike
                slots = np.zeros(scores.shape, np.int8)
                limits = some["upper"].to_pylist()
                for i in range(max(map(len, limits))):
                    limit = np.array([u[i] if i < len(u) else np.iinfo(np.int64).min for u in limits])
                    slots += scores <= limit[:, None]
                for slot in range(1, slots.max(initial=0) + 1):
                    row, column = best_of_rows(scores, allowed & (slots == slot), k)
                    found.append((some["anchor"].to_numpy()[row], np.full(len(row), slot), scores[row, column], ids[column]))
        anchor, slot, score, vec_id = map(np.concatenate, zip(*found))
        return pa.table({"anchor": anchor, "slot": slot.astype(np.int32), "score": score, "vec_id": vec_id})

    cell = ["part", "stripe", "width"]
    best = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, schema)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND,
    vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """[anchor_id, positive_id, rank, negative_id, positive_score, negative_score].

    ``is_anchor`` is a condition on ``vec_id``.  An anchor's positives are the ``positives``
    best other rows of its label, and for each of them up to ``negatives`` rows of other labels
    follow whose score lies within ``band`` hundredths of the positive's.  Scores are inner
    products; of equal ones the smaller id comes first.  Rows without id, label or vector, or
    with a missing or non-finite component, take no part.  Vectors are compared with those of
    the same length only.  A row that repeats an id counts on its own, but no row is a positive
    of an anchor with its id.  Other columns are not read; an empty table gives an empty result.
    """
    rows = stored(usable_vectors(embeddings, vec_id, label, vector))
    anchors = stored(rows.withColumn("anchor", F.monotonically_increasing_id()).where(is_anchor))
    everything = F.array(F.lit(np.iinfo(np.int64).max))
    found = best_per_slot(anchors.withColumn("upper", everything), rows, True, positives)
    low, high = band
    # Whole scores: at least low percent of the positive's and at most high percent, rounded inwards.
    limits = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        F.col("place").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"(score * {high} - pmod(score * {high}, 100)) div 100").alias("upper"),
    ))).alias("positives"))
    limits = stored(limits)
    limited = anchors.join(limits.select("anchor", F.col("positives.upper").alias("upper")), "anchor")
    slots = best_per_slot(limited, rows, False, negatives).groupBy("anchor").agg(
        F.collect_list(F.struct("slot", "place", F.col("score").alias("negative_score"), F.col("vec_id").alias("negative_id"))).alias("kept")
    )

    def merge(lists: Column, slot: Column) -> Column:
        """``lists`` for the slots below, the nearest first, with one for ``slot`` put before them."""
        own = F.array_sort(F.filter("kept", lambda r: r["slot"] == slot))
        below = F.coalesce(F.try_element_at(lists, F.lit(1)), F.filter("kept", lambda r: F.lit(False)))
        return F.concat(F.array(F.slice(F.concat(own, below), 1, negatives)), lists)

    nothing = F.filter(F.array("kept"), lambda x: F.lit(False))
    merged = F.aggregate(F.sequence(F.size("positives"), F.lit(1)), nothing, merge)
    answers = limits.join(slots, "anchor").join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    return (
        answers.select("anchor_id", F.explode(F.arrays_zip(F.col("positives").alias("positive"), merged.alias("best"))).alias("answer"))
        .select("anchor_id", "answer.positive.*", F.posexplode("answer.best").alias("before", "negative"))
        .where(F.col("positive_score") * low <= F.col("negative.negative_score") * 100)
        .select(
            "anchor_id", "positive_id", (F.col("before") + 1).cast("int").alias("rank"),
            "negative.negative_id", "positive_score", "negative.negative_score",
        )
    )
