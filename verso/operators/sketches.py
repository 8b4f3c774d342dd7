"""Approximate counting with bounded memory per group and per task.

* ``approx_distinct`` uses Apache DataSketches HLL sketches (``hll_sketch_agg``). A
  sketch starts as an exact list of hashed coupons and only turns into a dense
  ``2^lg_k`` register array once a group is large, so the many small groups of a
  Zipf-shaped key cost a few bytes each. With ``lg_k = 14`` the relative standard error
  of a large group is about 0.8%, so a 5% bound holds with a margin of six standard
  errors. Sketches merge map-side, so a hot group is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def approx_distinct(df: DataFrame, group: str, value: str, out: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(group, out)``: estimated distinct non-null ``value`` per group (0 when none)."""
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("double").alias(out)
    )
