"""A filter for 64-bit hashes: a bit for each value of their first bits.

It lets through all wanted hashes and some others, so that fewer rows leave a task for the
join that decides. Its largest size is fixed, whatever the number of wanted hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 26  # 8 MB


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a long column, packed."""
    bits = min(MAX_BITS, max(16, (hashes.count() * 256).bit_length()))
    place = F.shiftrightunsigned(column, 64 - bits)
    word = F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int)))")
    found = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(word.alias("word")).toArrow()  # 2 ** (bits - 6) rows at most
    out = np.zeros(1 << (bits - 6), dtype=np.int64)
    out[found["at"].to_numpy()] = found["word"].to_numpy()
    return out.view(np.uint8)


def contains(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of the wanted ones."""
    shift = np.uint64(64 - (len(filter_) * 8).bit_length() + 1)
    place = hashes.view(np.uint64) >> shift
    return (filter_[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
