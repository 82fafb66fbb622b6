"""Session settings and shared scratch space.

Library functions never create a session or set a master; callers pass one in.
``recommended_conf`` lists the settings the jobs are designed for, and
``shared_dir`` finds the cluster-wide folder (``spark.checkpoint.dir``) where jobs
that must cut lineage or stage files write.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume: adaptive execution re-plans joins and coalesces or
# splits shuffle partitions from runtime sizes, which also splits a skewed join key.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (per-sender totals) lives in RocksDB on the executors and is
    # checkpointed as per-batch changes, not as a full copy per batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Rows that a task of several sorts and aggregates takes at once.
ROWS_TOGETHER = 500_000


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024**2, minimum: int = 8) -> int:
    """A starting shuffle partition count for ``input_bytes`` of scanned data.

    Sized so that each shuffle partition holds about ``partition_bytes`` before
    adaptive execution coalesces small ones; for 100 TB this gives about 400,000.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def size_shuffles(spark: SparkSession, *paths: str) -> None:
    """Set the session's shuffle partition count from the size of the input files at ``paths``."""
    total = 0
    for path in paths:
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(pattern) or [])
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(total)))


def build_session(app_name: str = "chorus", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a fresh local
    folder is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="chorus-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None when it lives elsewhere."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return a frame reading it back.

    Used by iterative and multi-stage jobs so that a lost executor recomputes from the
    checkpoint rather than from the start of a long lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as a table in the shared folder and return a frame reading it back.

    Like ``cut_lineage``, for loops of many rounds: a checkpoint keeps the size that was
    estimated for its plan, which multiplies with every join of every round, while a table
    has the size of its files.
    """
    path = new_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_by_rows(df, rows: int, *columns: str, together: int = ROWS_TOGETHER):
    """Hash-partition ``df``, of up to ``rows`` rows, on ``columns`` with about ``together`` rows in each part.

    Adaptive execution joins shuffle partitions by their compressed size.  Short sorted values
    shrink so much there that a task would hold millions of rows, once for every step.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // together)), *columns)
