"""Intermediate tables of the corpus operators, and the raw tables they read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from verso.session import work_path


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared one and read it back.

    It cuts the lineage: a lost executor costs later steps a read, not the work before it,
    and row numbers once given stay the same.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
