"""Close spellings: tokens within two edits of a term, found by their pieces.

Cut a token into three pieces. Two edits leave one of them as it is, moved by two places at most.
So each token is filed under its pieces and each term looks up the parts of it that could be a
piece of a token of about its length. Only these pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PIECES = EDITS + 1


def _cut(length: Column, i: int | Column) -> Column:
    """Where the ``i``-th of a token's pieces starts, from 0."""
    return F.floor(length * i / PIECES).cast("int")


def _piece(text: Column, length: Column, i: Column, start: Column) -> Column:
    """What ``text`` has from ``start`` in the width of piece ``i`` of a token of this length."""
    return F.struct(length.alias("length"), i.alias("i"), F.substring(text, start + 1, _cut(length, i + 1) - _cut(length, i)).alias("piece"))


def close_spellings(terms: DataFrame, tokens: DataFrame) -> DataFrame:
    """``(term, token, distance)`` of all distinct ``terms`` (term) and ``tokens`` (token) one or two edits apart.

    An edit inserts, deletes or replaces one character; nulls match nothing.
    """
    pieces = F.sequence(F.lit(0), F.lit(PIECES - 1))
    n = F.char_length("token")
    filed = tokens.where("token IS NOT NULL").select("token", F.explode(F.transform(pieces, lambda i: _piece(F.col("token"), n, i, _cut(n, i)))).alias("key"))
    m = F.char_length("term")
    lengths = F.sequence(F.greatest(m - EDITS, F.lit(0)), m + EDITS)
    moves = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    looked_up = F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(pieces, lambda i: F.transform(
        F.filter(F.transform(moves, lambda by: _cut(length, i) + by), lambda start: start.between(0, m)),
        lambda start: _piece(F.col("term"), length, i, start))))))
    asked = terms.where("term IS NOT NULL").select("term", F.explode(F.array_distinct(looked_up)).alias("key"))
    pairs = asked.join(filed, "key").select("term", "token").distinct()
    return pairs.withColumn("distance", F.levenshtein("term", "token")).where(F.col("distance").between(1, EDITS))
