"""Constraint checks. The raw tables enforce no keys, so each declared constraint becomes
a job that returns the offending rows; ``require_empty`` turns a report into a strict
load that fails when anything is reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised by a strict load when a constraint report is not empty."""


def key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: repeated or (partly) null.

    One row per distinct key value (nulls equal) held by more than one row or with a
    null part: ``n_rows`` rows, ``n_distinct`` distinct whole rows, and ``kind`` one of
    ``null_key``, ``duplicate`` (all rows equal) or ``conflict``.

    Two aggregations: whole rows first (equal repeats merge map-side), then per key. A
    key held by a third of all rows is pre-aggregated in every task before the shuffle.
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    kind = (
        F.when(has_null, "null_key")
        .when(F.col("n_distinct") == 1, "duplicate")
        .otherwise("conflict")
    )
    return (
        per_key.where(has_null | (F.col("n_rows") > 1))
        .select(*keys, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"), kind.alias("kind"))
    )


def foreign_key_report(child: DataFrame, parent: DataFrame, child_keys: Sequence[str],
                       fk: str, parent_key: str) -> DataFrame:
    """Distinct ``child_keys + [fk]`` rows whose non-null ``fk`` matches no parent key.

    A left-anti join: only the parent key column is read, and a small parent side is
    broadcast by adaptive execution once its real size is known.
    """
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    cols = list(dict.fromkeys([*child_keys, fk]))
    return (
        child.select(*cols).where(F.col(fk).isNotNull()).distinct()
        .join(parents, F.col(fk) == F.col("_pk"), "left_anti")
    )


def length_report(df: DataFrame, table_name: str, row_key: "F.Column", limits: dict[str, int]) -> DataFrame:
    """Values longer than their declared limit, in Unicode code points.

    One row per distinct ``(table_name, row_key, column_name, length)``; nulls never
    violate. ``row_key`` is a string Column identifying the row.
    """
    parts = []
    for col_name, limit in limits.items():
        n = F.char_length(F.col(col_name))
        parts.append(
            df.where(n > limit).select(
                F.lit(table_name).alias("table_name"),
                row_key.alias("row_key"),
                F.lit(col_name).alias("column_name"),
                n.cast("int").alias("length"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def type_report(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Raw texts in ``columns`` that are not integers of up to 64 bits.

    One row per distinct ``(table_name, column_name, value)`` with its ``n_rows``. A null is
    valid; an empty text is not. All columns are checked in one pass over the rows, and only
    faults leave a task.
    """
    whole = lambda c: F.col(c).rlike(r"^[+-]?[0-9]+\z") & F.col(c).try_cast("bigint").isNotNull()
    faults = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~whole(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in columns
    ]))
    found = df.select(F.explode(faults).alias("f")).groupBy("f.column_name", "f.value").agg(F.count(F.lit(1)).alias("n_rows"))
    return found.select(F.lit(table_name).alias("table_name"), "column_name", "value", "n_rows")


def split_by_nulls(df: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with ``missing_fields``) for required ``fields``."""
    names = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    tagged = df.withColumn("missing_fields", names)
    return (
        tagged.where(F.col("missing_fields") == "").drop("missing_fields"),
        tagged.where(F.col("missing_fields") != ""),
    )


def require_empty(report: DataFrame, what: str) -> None:
    """Strict load: raise ``ConstraintViolation`` when ``report`` has any row."""
    if not report.isEmpty():
        raise ConstraintViolation(f"{what}: constraint violated")
