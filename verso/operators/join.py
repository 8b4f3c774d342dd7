"""Joins to a lookup table when a few keys hold much of the rows.

A common word stands in most documents, so a plain join by word sends most rows to one task.
``join_spread`` broadcasts the lookup rows of the most frequent keys, a fixed number of them,
and deals the rows that they answer over all tasks. Any other key holds a small share of the
rows: with 1,000 keys broadcast, less than a thousandth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000


def join_spread(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], frequency: str,
                spread_by: Sequence[str], frequent: int = FREQUENT) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row for each value of ``keys``.

    ``frequency`` is the lookup column that tells how many rows a key has, and the ``frequent``
    keys with the most are broadcast. ``spread_by`` names columns of ``rows`` whose values
    differ within a key. Rows with a null key match nothing.
    """
    keys = list(keys)
    values = [c for c in lookup.columns if c not in keys]
    packed = lookup.select(*keys, F.struct(*values).alias("_value"), F.col(frequency).alias("_n"))
    known = lambda df, value: df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_value").alias(value))
    same = [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)]
    drop = [f"_k{i}" for i in range(len(keys))]

    top = packed.orderBy(F.desc("_n"), *keys).limit(frequent)
    first = rows.dropna(subset=keys).join(F.broadcast(known(top, "_top")), same, "left").drop(*drop)
    # The second join is by key and place. Rows that have their answer go to places of their own.
    place = F.when(F.col("_top").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64(*spread_by))
    rest = known(packed, "_rest").withColumn("_at", F.xxhash64(*drop))
    both = first.withColumn("_place", place).join(rest, [*same, F.col("_place") == F.col("_at")], "left")
    found = both.withColumn("_value", F.coalesce("_top", "_rest")).where(F.col("_value").isNotNull())
    return found.select(*rows.columns, *[F.col(f"_value.{v}").alias(v) for v in values])
