"""Session settings and the shared working folder.

Jobs that must cut lineage or keep intermediate tables write them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only a
local session with no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession

# Settings a job over large tables wants; callers apply them to their own session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (seen request ids, first crawls per comment id) grows with the data
    # and has no watermark to trim it; RocksDB keeps it on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to a session (all runtime-settable)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. A local session
    without either gets a fresh temporary folder, which is also set as its checkpoint
    folder. A cluster session without one is an error: machine-local folders are not
    shared between executors.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    d = tempfile.mkdtemp(prefix="verso-")
    sc.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's stored tables.

    Any part that looks like a path (a data folder) is reduced to a short readable slug
    plus a digest, so different inputs never share a folder.
    """
    clean = []
    for p in parts:
        if "/" in p or ":" in p:
            slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", p.rstrip("/").rsplit("/", 1)[-1])
            p = f"{slug}-{hashlib.sha1(p.encode()).hexdigest()[:10]}"
        clean.append(p)
    return "/".join([shared_dir(spark), "verso", *clean])


def ensure_parallelism(df):
    """Spread rows over the cluster when a scan yields fewer partitions than cores.

    A small or single-row-group file is read by one task; CPU-heavy per-row work (regex
    tokenizing) would then run on one core. Large inputs already have many splits and are
    returned unchanged, so no shuffle is added where it is not needed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
