"""Bulk-load files: comma-separated, double-quoted CSV with doubled embedded quotes.

Conventions (shared by writer and reader): a null is an unquoted empty field, an empty
string is ``""``, and leading or trailing spaces are kept (Spark's writer trims them by
default). Reading uses an explicit schema and fails the load on a row that
does not parse (wrong field count, non-integer id). Quoted fields may hold newlines. Only files
in which one does are parsed whole (``multiLine``); all others are split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker that no field holds, so only an unquoted empty field reads as null.
_NULL_MARKER = "\u0000"


def write_csv(df: DataFrame, path: str, header: bool = False, quote_all: bool = False) -> None:
    """Write ``df`` as CSV: ',' separator, '"' quotes, embedded quotes doubled."""
    (
        df.write.mode("errorifexists")
        .option("sep", ",").option("quote", '"').option("escape", '"')
        .option("header", header).option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _fields_span_lines(spark: SparkSession, path: str, line_end: str) -> bool:
    """Whether some line has an odd number of quotes, so that a quoted field may go on in the next."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.translate(line, '"', ""))
    return not spark.read.option("lineSep", line_end).text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
             line_end: str = "\n") -> DataFrame:
    """Read CSV with the declared ``schema``; a malformed row fails the load.

    Rows end with ``line_end``, which is never guessed: quoted fields may hold other line ends.
    """
    return (
        spark.read.schema(schema)
        .option("sep", ",").option("quote", '"').option("escape", '"')
        .option("header", header).option("multiLine", _fields_span_lines(spark, path, line_end)).option("lineSep", line_end)
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, names: list[str], header: bool = False) -> DataFrame:
    """Read CSV with every field as a string (for type checks before a typed load)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return read_csv(spark, path, schema, header=header)
