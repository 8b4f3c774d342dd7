"""Ranking without funnelling a large group into one task.

* ``page_within_groups`` returns the rows ranked ``lo..hi`` of every group. Rows are
  first ranked within ``(group, bucket)`` where the bucket is a hash of a tie-free
  column, and only the best ``hi`` of each bucket survive; the final ranking per group
  then sees at most ``buckets * hi`` rows, however many rows the group holds.
* ``global_positions`` numbers rows 1..n in a total order with a range-partitioned sort
  (split by sampled bounds, so one hot value spreads over many tasks), per-partition
  counts and a broadcast table of partition offsets (one row per partition).
* ``ranks_within_groups`` ranks every row of every group: a group's rank is its global
  position minus the position of the group's first row, found by an aggregate that is
  combined map-side and joined back by group key (adaptive execution splits a hot group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verso.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 16


def page_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       lo: Column, hi: Column, tie_free: str,
                       rank_col: str = "rank", buckets: int = DEFAULT_BUCKETS,
                       size_col: str | None = None, size_of: Column | None = None, dealt: bool = False) -> DataFrame:
    """Rows whose 1-based rank within their group lies in ``[lo, hi]``.

    ``order`` must be a total order within a group (end it with a unique column);
    ``tie_free`` names a column that is unique within a group and spreads its rows
    over the buckets. With ``size_col`` every returned row also carries its group's row
    count: each bucket counts its own rows, and every non-empty bucket keeps its rank-1
    row, so the group size is the sum of those rows' bucket counts. No second pass over
    the input is needed. ``size_of`` is what a row counts for, by default 1. ``dealt`` rows have a column ``_bucket`` already, by which they may
    be partitioned, so that only the best of each bucket are moved.
    """
    group = list(group)
    b = F.col("_bucket") if dealt else F.pmod(F.xxhash64(F.col(tie_free)), F.lit(buckets))
    in_bucket = Window.partitionBy(*group, "_bucket")
    local = (
        df.withColumn("_bucket", b)
        .withColumn("_local", F.row_number().over(in_bucket.orderBy(*order)))
        .withColumn("_bucket_rows", F.sum(F.lit(1) if size_of is None else size_of).over(in_bucket))
        .where(F.col("_local") <= hi)
    )
    in_group = Window.partitionBy(*group)
    ranked = local.withColumn(rank_col, F.row_number().over(in_group.orderBy(*order)))
    if size_col:
        ranked = ranked.withColumn(
            size_col, F.sum(F.when(F.col("_local") == 1, F.col("_bucket_rows"))).over(in_group)
        )
    return ranked.where((F.col(rank_col) >= lo) & (F.col(rank_col) <= hi)).drop("_bucket", "_local", "_bucket_rows")


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based position of each row in the total order ``order``.

    The sorted data is checkpointed to the shared folder so that partition numbers and
    row numbers are fixed before they are counted; a lost executor then re-reads the
    checkpoint instead of recomputing a sort whose sampled bounds could differ.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    s = df.orderBy(*order).checkpoint(eager=True)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        s.join(F.broadcast(offsets), "_pid")
        .withColumn(pos_col, (F.col("_off") + F.col("_row") + 1).cast("bigint"))
        .drop("_pid", "_row", "_off")
    )


def ranks_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                        rank_col: str = "rank") -> DataFrame:
    """Add the 1-based rank of every row within its group (``order`` is a total order)."""
    group = list(group)
    pos = global_positions(df, [*[F.col(g).asc_nulls_first() for g in group], *order], "_gpos")
    starts = pos.groupBy(*group).agg(F.min("_gpos").alias("_start"))
    return (
        pos.join(starts, group)
        .withColumn(rank_col, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
        .drop("_gpos", "_start")
    )
