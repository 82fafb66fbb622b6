"""Exact deduplication with keyed streaming state.

Documents stream through a state store on the executors' disks that never expires: per
digest of the normalised text it keeps the smallest document id, the number of copies and
where the kept copy's text lies.  Rows that hit a known digest are then compared with the
kept text itself, so two texts that merely share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.key_filter import keep_possible
from chorus.llm.locators import ROW, drop_found
from chorus.session import cut_lineage, new_path

_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Batches upload their changes, not all files of the store, and many small stores don't reserve disk ahead.
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.allowFAllocate": "false",
    # A store that isn't in use holds no memory.
    f"{_STORE}.unloadOnCommit": "true",
}


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def keep_first(rows: DataFrame, *keys: str) -> DataFrame:
    """Aggregate [digest, keep, copies] over a stream (or table) of [digest, doc_id, row].

    ``keep`` is the kept copy: its ``doc_id`` and its locator ``row``.  There is no
    watermark, so no digest is ever forgotten; changed digests are emitted per batch.
    """
    return rows.groupBy(*(keys or ("digest",))).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("copies")
    )


def run_keyed_state(spark: SparkSession, arrivals: str, state: str, output: str) -> DataFrame:
    """Stream the Parquet files in ``arrivals`` through ``keep_first``: the newest row per digest.

    ``state`` is the checkpoint folder: a later call with the same folders reads only new
    files and goes on from the stored state.  Each batch writes its changed digests to a
    folder of its own under ``output``, which a repeated batch overwrites.
    """
    schema = spark.read.parquet(arrivals).select("digest", "doc_id", "row").schema
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        keep_first(spark.readStream.schema(schema).parquet(arrivals)).writeStream.outputMode("update").option(
            "checkpointLocation", state
        ).foreachBatch(
            lambda batch, n: batch.write.mode("overwrite").parquet(f"{output}/batch={n}")
        ).trigger(availableNow=True).start().awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    newest = spark.read.parquet(output).groupBy("digest").agg(F.max_by(F.struct("keep", "copies"), "batch").alias("newest"))
    return newest.select("digest", "newest.*")


def exact_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = lambda c: F.sha2(c, 256),
) -> DataFrame:
    """One row per document: [row, doc_id, keep_id, group_size, kept, digest].

    Texts are equal when their normalised forms are; the smallest id of equal texts stays, a
    null id after all others.  Null and empty texts are equal.  Rows that repeat an id are
    told apart, so exactly one row of a group is kept.  Other columns are not read; an empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    base = new_path(spark, "exact-dedup")
    documents.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text")).select(
        "doc_id", "text", digest(F.col("text")).alias("digest"), F.expr("uuid()").alias("row")
    ).write.parquet(f"{base}/arrivals")
    arrivals = spark.read.parquet(f"{base}/arrivals")
    groups = cut_lineage(run_keyed_state(spark, f"{base}/arrivals", f"{base}/state", f"{base}/changes"))
    # A digest hit counts only if the texts agree byte for byte: then the smallest and the
    # largest text of the group are the same.
    repeated = groups.where("copies > 1").select("digest")
    texts = keep_possible(arrivals.select("digest", "text"), repeated, "digest").join(repeated, "digest")
    clashes = cut_lineage(
        texts.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where("least != most").select("digest")
    )
    found = arrivals.select("digest", "doc_id", "row").join(groups, "digest")
    if not clashes.isEmpty():
        apart = arrivals.join(clashes, "digest")
        regrouped = keep_first(apart, "digest", "text")
        found = found.join(clashes, "digest", "left_anti").unionByName(
            apart.join(regrouped, ["digest", "text"]).select("digest", "doc_id", "row", "keep", "copies")
        )
    return found.select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest",
    )


def drop_exact_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each text, with all its columns; also of rows that repeat an id or have none."""
    return drop_found(documents, lambda rows: exact_duplicates(rows, ROW, text).where("NOT kept"), doc_id)
