"""Audit replicas of web archives with Merkle trees over byte ranges.

Every record is hashed, records are hashed together by the range of offsets they start in,
and ranges by the range 16 times as wide that holds them, up to a root per archive.  Two
replicas are compared at their roots first; only ranges whose hashes differ are opened, so
sound parts of an archive are settled by one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.session import cut_lineage

# Offsets are cut at these bits: ranges of 64 KB, 1 MB, 16 MB ... and the whole archive.
LEVELS = (16, 20, 24, 28, 32, 36, 63)


def _joint_hash(place: str) -> Column:
    """One hash over the hashes of a range, in order of their places."""
    return F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(place, "hash")))), 256)


def hash_records(records: DataFrame) -> DataFrame:
    """[archive, offset, hash] from records [archive, offset, content]; records at one offset count together."""
    hashes = records.select("archive", "offset", F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("")).alias("hash"))
    return hashes.groupBy("archive", "offset").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ","), 256).alias("hash"))


def build_tree(hashes: DataFrame) -> list[DataFrame]:
    """The levels of the tree from hashed records up to the roots: each [archive, place, hash].

    ``place`` is the offset at level 0 and the number of the range above.  A range holds at
    most 16 ranges, or the records that start within 64 KB.
    """
    levels = [cut_lineage(hashes.select("archive", F.col("offset").alias("place"), "hash"))]
    for below, bits in zip((0, *LEVELS), LEVELS):
        wider = levels[-1].withColumn("range", F.shiftright("place", bits - below)).groupBy("archive", "range").agg(_joint_hash("place").alias("hash"))
        levels.append(cut_lineage(wider.select("archive", F.col("range").alias("place"), "hash")))
    return levels


def compare_trees(ours: list[DataFrame], theirs: list[DataFrame]) -> DataFrame:
    """Records that differ: [archive, offset, problem], found from the roots down."""
    suspects = None
    for level in range(len(LEVELS), -1, -1):
        a, b = ours[level], theirs[level]
        if suspects is not None:
            shift = LEVELS[level] - (LEVELS[level - 1] if level else 0)
            a, b = (
                t.join(suspects, t["archive"].eqNullSafe(suspects["_archive"]) & (F.shiftright(t["place"], shift) == suspects["_range"]), "left_semi")
                for t in (a, b)
            )
        both = a.alias("a").join(b.alias("b"), F.col("a.archive").eqNullSafe(F.col("b.archive")) & (F.col("a.place") == F.col("b.place")), "full")
        differing = both.where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(
            F.coalesce("a.archive", "b.archive").alias("_archive"), F.coalesce("a.place", "b.place").alias("_range"),
            F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("altered").alias("problem"),
        )
        suspects = cut_lineage(differing)
    return suspects.select(F.col("_archive").alias("archive"), F.col("_range").alias("offset"), "problem")


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """[archive, offset, problem] for every record that the replica altered, lacks or adds.

    Both tables hold records as [archive, offset, content]; other columns are not read.  An
    altered record has other content at the same offset, null counting as content of its
    own.  Records without an offset belong to no range; each replica's are hashed as if they
    stood at offset -1.  Two empty tables differ in nothing.
    """
    trees = [build_tree(hash_records(t.withColumn("offset", F.coalesce(F.col("offset").cast("long"), F.lit(-1))))) for t in (original, replica)]
    return compare_trees(*trees)
