"""Typed scans of the raw tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verso.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns with the declared types (missing columns become null)."""
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    Only the declared columns are selected, so Parquet column pruning applies and later
    projections prune further.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return conform(df, TABLES[name])
