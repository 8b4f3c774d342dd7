"""Versioned Parquet stores: readers see a whole old version or a whole new one.

A store is a folder of versions ``v=<time>-<random>``. A writer fills a new version
folder with one or more Parquet tables and then creates the ``_COMMITTED`` marker; readers
take the newest version that has the marker. A writer that stops half-way leaves a
version without the marker, which readers ignore, and the next run simply writes a new
version. Old versions are left in place for readers still using them; removing them is
a retention decision for the store's owner.

File-system calls go through the Hadoop ``FileSystem`` of the session, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def new_version(base: str) -> str:
    """A fresh version folder under ``base``; names sort in creation order."""
    return f"{base.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, version: str) -> None:
    touch(spark, f"{version}/{MARKER}")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version folder of ``base``, or None."""
    for name in reversed(list_names(spark, base)):
        if name.startswith("v=") and exists(spark, f"{base.rstrip('/')}/{name}/{MARKER}"):
            return f"{base.rstrip('/')}/{name}"
    return None


def write_version(spark: SparkSession, base: str, tables: dict[str, DataFrame], parallel: int = 4,
                  partition_by: dict[str, list[str]] | None = None, lookup_by: dict[str, str] | None = None) -> str:
    """Write every table of ``tables`` into a new version, then commit it; return it.

    Tables are written by up to ``parallel`` concurrent Spark jobs (the scheduler runs
    jobs from several driver threads side by side); the version is committed only after
    all of them have succeeded. ``partition_by`` names partition columns per table, and
    ``lookup_by`` a column whose Bloom filters let lookups skip parts without a value.
    """
    version = new_version(base)
    write_tables(version, tables, parallel, partition_by, lookup_by)
    commit(spark, version)
    return version


def write_tables(version: str, tables: dict[str, DataFrame], parallel: int = 4,
                 partition_by: dict[str, list[str]] | None = None, lookup_by: dict[str, str] | None = None) -> None:
    """Write tables into an uncommitted version folder (see ``write_version``)."""
    partition_by, lookup_by = partition_by or {}, lookup_by or {}

    def write(item):
        name, df = item
        w = df.write.mode("errorifexists")
        if name in partition_by:
            w = w.partitionBy(*partition_by[name])
        if name in lookup_by:
            w = w.option(f"parquet.bloom.filter.enabled#{lookup_by[name]}", True).option("parquet.bloom.filter.adaptive.enabled", True)
        w.parquet(f"{version}/{name}")

    if parallel > 1 and len(tables) > 1:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            for f in [pool.submit(write, item) for item in tables.items()]:
                f.result()
    else:
        for item in tables.items():
            write(item)


def read_current(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read ``table`` of the newest committed version of ``base``."""
    v = current_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(f"{v}/{table}")
