"""Cleaning a comment column and counting its n-grams.

``sanitize`` adds the four cleaned strings with the token array computed once per row in
its own projection; it is a narrow transformation (no shuffle). The counting jobs explode
grams and aggregate with map-side combining; per-group top-k uses a literal rank bound so
Spark limits every group inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verso.functions import text as X


def with_tokens(df: DataFrame, col: str = "body", out: str = "_tokens") -> DataFrame:
    """Add the clean token array of ``col`` as its own column (the regex runs once)."""
    return df.withColumn(out, X.clean_tokens(F.col(col)))


def sanitize(df: DataFrame, col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus parsed_text, unigrams, bigrams and trigrams of ``col``."""
    keep = keep if keep is not None else df.columns
    t = with_tokens(df.select(*keep, F.col(col).alias("_text")), "_text")
    return t.select(*keep, *[v.alias(k) for k, v in X.sanitize_columns("_tokens").items()])


def sanitize_compat(df: DataFrame, col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """As ``sanitize``, but with the legacy cleaner's rules, quirks included."""
    keep = keep if keep is not None else df.columns
    t = df.select(*keep, X.compat_prepared_text(F.col(col)).alias("_text"))
    return t.select(*keep, *[v.alias(k) for k, v in X.compat_sanitize_columns("_text").items()])


def ngram_arrays(df: DataFrame, col: str = "body", keep: list[str] | None = None, out: str = "grams") -> DataFrame:
    """``keep`` columns plus ``[unigrams, bigrams, trigrams]`` as ``array<array<string>>``."""
    keep = keep if keep is not None else df.columns
    t = with_tokens(df.select(*keep, F.col(col).alias("_text")), "_text")
    return t.select(*keep, X.gram_lists("_tokens").alias(out))


def _tagged(n: int, occ: int, doc: int):
    return lambda g: F.struct(F.lit(n).alias("n"), g.alias("gram"), F.lit(occ).alias("occ"), F.lit(doc).alias("doc"))


def gram_counts(df: DataFrame, id_col: str = "id", col: str = "body", sizes=(1, 2, 3)) -> DataFrame:
    """``(n, gram, occurrences, n_comments)`` over all rows of ``df`` (one row per id).

    Every row emits each gram use tagged as an occurrence and each of its distinct grams
    (``array_distinct``) tagged as a comment, so one aggregation per ``(n, gram)`` gives
    both counts. It combines map-side: a shuffle carries one partial row per gram and
    task, never one row per gram use.
    """
    t = with_tokens(df.select(F.col(col).alias("_text")), "_text")
    arrays = {1: X.word_tokens("_tokens"), 2: X.ngram_array("_tokens", 2), 3: X.ngram_array("_tokens", 3)}
    g = t.select(*[arrays[n].alias(f"_g{n}") for n in sizes])
    parts = []
    for n in sizes:
        parts.append(F.transform(F.col(f"_g{n}"), _tagged(n, 1, 0)))
        parts.append(F.transform(F.array_distinct(F.col(f"_g{n}")), _tagged(n, 0, 1)))
    uses = g.select(F.explode(F.concat(*parts)).alias("_s")).select("_s.*")
    return uses.groupBy("n", "gram").agg(
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.sum("doc").cast("bigint").alias("n_comments"),
    ).select(F.col("n").cast("int"), "gram", "occurrences", "n_comments")


def top_grams_per_group(df: DataFrame, group: str, col: str = "body", n: int = 2, k: int = 10) -> DataFrame:
    """The ``k`` most used ``n``-grams per ``group``: ``group, rank, gram, occurrences``.

    Ranked by occurrences descending, then gram ascending (code-point order). The rank
    filter uses a literal bound, so Spark applies a per-task group limit before the
    shuffle and a large group never reaches the final window whole.
    """
    t = with_tokens(df.select(group, F.col(col).alias("_text")), "_text")
    arr = X.word_tokens("_tokens") if n == 1 else X.ngram_array("_tokens", n)
    grams = t.select(group, F.explode(arr).alias("gram"))
    counts = grams.groupBy(group, "gram").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy(group).orderBy(F.col("occurrences").desc(), F.col("gram").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int"), "gram", F.col("occurrences").cast("bigint"))
    )
