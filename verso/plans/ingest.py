"""Ingest jobs: raw dumps and bulk-load files into typed Parquet tables.

These take explicit file paths. Each conversion is done once (``convert_once``): a rerun
after a stop converts only what is missing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verso.operators import grams as gr
from verso.operators import validate as va
from verso.schemas import COMMENT_LABELS, COMMENTS, SUBMISSIONS, TABLES
from verso.sources import store
from verso.sources.convert import convert_once, parquet_once, rename
from verso.sources.csv import read_csv, read_csv_strings
from verso.sources.json import CORRUPT, extract_fields, read_json_array_lines, read_json_lines


def load_search_table(spark: SparkSession, csv_path: str, name: str, target: str) -> DataFrame:
    """Bulk-load a headerless search-table CSV (artist, song or song_token) to Parquet.

    Typed by the declared schema; a malformed row fails the load and no target is left.
    """
    return parquet_once(spark, lambda: read_csv(spark, csv_path, TABLES[name], header=False), target)


def type_faults(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Values in raw search-table files that don't fit their declared integer columns.

    ``files`` maps a table (artist, song, song_token) to its headerless CSV. The files are
    read as text, so all faults are found in one go, with their number of rows.
    """
    parts = []
    for name, path in files.items():
        raw = read_csv_strings(spark, path, TABLES[name].names)
        parts.append(va.type_report(raw, name, [f.name for f in TABLES[name].fields if isinstance(f.dataType, T.IntegralType)]))
    return reduce(DataFrame.unionByName, parts)


def load_search_files(spark: SparkSession, files: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Strict bulk load: nothing is written if any file has a value that doesn't fit its column."""
    va.require_empty(type_faults(spark, files), "declared column types")
    return {name: load_search_table(spark, path, name, f"{out_dir.rstrip('/')}/{name}.parquet") for name, path in files.items()}


def convert_labels(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Convert the label CSV (with header) to Parquet once: string id, integer labels."""
    return parquet_once(spark, lambda: read_csv(spark, csv_path, COMMENT_LABELS, header=True), target)


def convert_comments(spark: SparkSession, json_path: str, target: str, corrupt_target: str) -> DataFrame:
    """Convert a JSON Lines comment dump (bzip2 or plain) to Parquet once.

    The 17-field schema is explicit. Lines whose values do not fit it are written to
    ``corrupt_target`` instead of becoming rows with silent nulls.
    """
    return _split_once(spark, lambda: read_json_lines(spark, json_path, COMMENTS), target, corrupt_target)


def _split_once(spark: SparkSession, load, target: str, corrupt_target: str) -> DataFrame:
    """Write parsed JSON once, in one pass: rows that fit to ``target``, the other lines to ``corrupt_target``.

    Both are partitions of one write and are renamed into place, the target last, so a stop
    half-way leaves no target and the next run starts anew.
    """
    if not store.exists(spark, target):
        parent, _, name = target.rstrip("/").rpartition("/")
        attempt = f"{parent}/.{name}.attempt-{uuid.uuid4().hex[:12]}"
        parsed = load()
        parsed.withColumn("fits", F.col(CORRUPT).isNull()).write.mode("errorifexists").partitionBy("fits").parquet(attempt)
        for fits, path in (("false", corrupt_target), ("true", target)):
            if not store.exists(spark, path) and not (store.exists(spark, f"{attempt}/fits={fits}") and rename(spark, f"{attempt}/fits={fits}", path)):
                convert_once(spark, lambda: spark.createDataFrame([], parsed.schema), path)
    return spark.read.parquet(target).drop(CORRUPT)


def convert_submissions(spark: SparkSession, json_path: str, target: str, schema=None) -> DataFrame:
    """Convert the submission dump to Parquet once; the schema is inferred unless given.

    When the target exists nothing is read, so inference is skipped as well.
    """
    return parquet_once(spark, lambda: read_json_lines(spark, json_path, schema, keep_corrupt=False), target)


def convert_comment_array(spark: SparkSession, path: str, target: str, corrupt_target: str) -> DataFrame:
    """Convert a comment dump written as a JSON array, one object per line, to Parquet once.

    Lines that are no comment object go to ``corrupt_target`` as they stand.
    """
    return _split_once(spark, lambda: read_json_array_lines(spark, path, COMMENTS), target, corrupt_target)


def extract_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Each JSON Lines comment's id and body (escapes decoded; missing body is null)."""
    fields = T.StructType([T.StructField("id", T.StringType()), T.StructField("body", T.StringType())])
    return extract_fields(spark, path, fields)


def prepare_comment_corpus(spark: SparkSession, labels_csv: str, submissions_json: str,
                           comments_json: str, out_dir: str) -> DataFrame:
    """Convert the three raw sources to Parquet once, read them back and add n-gram arrays.

    Writes ``labels``, ``submissions``, ``comments`` (and ``comments_corrupt``) and
    ``comments_grams`` under ``out_dir``; returns the comments with their ``grams``.
    """
    out = out_dir.rstrip("/")
    convert_labels(spark, labels_csv, f"{out}/labels")
    convert_submissions(spark, submissions_json, f"{out}/submissions", SUBMISSIONS)
    comments = convert_comments(spark, comments_json, f"{out}/comments", f"{out}/comments_corrupt")
    with_grams = gr.ngram_arrays(comments, "body", comments.columns)
    return parquet_once(spark, lambda: with_grams, f"{out}/comments_grams")
