"""Drop lines whose template recurs in other documents.

Lines are sorted into a template tree of fixed depth: by their number of words, then by their
leading words. In a leaf, a line's other words are cut into three stretches, and each of its
templates leaves one of them open as a variable field; words with digits are open anywhere. So
two lines share a template if they differ in a name, a date or a number, and a template is
one hash, counted by an aggregate however many lines a leaf has. A template needs fixed words
for at least half of the line; a line with fewer, such as a table row of figures, recurs only
if all its words do. Short lines have no open words either, and as they also recur by chance, it takes three rows for them to count as recurring.

The first document with a template keeps its line, so no content is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.tables import keep, table
from verso.llm.textbytes import LOWER, NOT_SPACE, Sums, Spans, mix, slices, text_bytes, words

LEAST_WORDS = 4  # shorter lines are compared by all their words
SHORT_ROWS = 3  # rows that must hold a short line before it counts as recurring
LEADING = 3
OPEN_FROM = 12  # words of a line that may have an open stretch
STRETCHES = 3

_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[0x30:0x3A] = 1


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line, template, weight) of all lines with words; a long line has three templates.

    A template recurs if its weights sum up to ``SHORT_ROWS``. A short line weighs 1 where a text
    has it first and 0 where the text repeats it; any other line weighs enough alone.
    """
    data, offsets = text_bytes(texts)
    start, end, text = words(data, offsets, NOT_SPACE)
    if not len(start):
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))
    h = Spans(LOWER[data]).hash(start, end)
    exact = Sums(h)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = digits[end] > digits[start]
    h[number] = 1
    numbers = np.concatenate([[0], np.cumsum(number)])
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    line = breaks[start] - breaks[offsets[text]]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (line[1:] != line[:-1])]))
    n = np.diff(np.append(first, len(text)))
    own = mix(exact.span(first, first + n) ^ mix(n.astype(np.uint64)))  # all words as they are
    short = n < LEAST_WORDS
    brief, brief_key = first[short], own[short]
    new = np.zeros(len(brief), dtype=np.int64)
    new[np.unique(mix(text[brief].astype(np.uint64)) ^ brief_key, return_index=True)[1]] = 1
    first, n, own = first[~short], n[~short], own[~short]
    sums = Sums(h)
    leaf = mix(n.astype(np.uint64)) ^ sums.span(first, first + LEADING)
    rest = first + LEADING
    cut = [rest + (n - LEADING) * i // STRETCHES for i in range(STRETCHES + 1)]
    stretch = [mix(sums.span(a, b) + np.uint64(i)) for i, (a, b) in enumerate(zip(cut, cut[1:], strict=False))]
    long = n >= OPEN_FROM
    whole = mix(leaf + sum(stretch))
    words_fixed = lambda a, b: b - a - (numbers[b] - numbers[a])
    fixed = words_fixed(first, first + n)
    told = lambda key, kept: np.where(2 * kept >= n, key, own)
    out = [(first[~long], told(whole, fixed)[~long])]
    for i in range(STRETCHES):
        key = mix(leaf + whole.dtype.type(i + 1) + sum(s for j, s in enumerate(stretch) if j != i))
        out.append((first[long], told(key, fixed - words_fixed(cut[i], cut[i + 1]))[long]))
    weight = np.concatenate([np.full(sum(len(o[0]) for o in out), SHORT_ROWS), new])
    out.append((brief, brief_key))
    at, key = np.concatenate([o[0] for o in out]), np.concatenate([o[1] for o in out])
    return text[at], line[at], key, weight


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, line, key, weight = templates(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("who").take(pa.array(text)), pa.array(line.astype(np.int32)), pa.array(weight.astype(np.int32))],
                                         names=["template", "who", "line", "weight"])


def _without(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct ``doc``, so their columns clash with no other, with the text that is left and ``dropped``."""
    who = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = keep(docs.select(who.alias("who"), "text").mapInArrow(_templates, "template long, who long, line int, weight int"), "templates")
    recurring = found.groupBy("template").agg(F.min("who").alias("keeper"), F.max("who").alias("last"), F.sum("weight").alias("weight")).where(f"keeper < last AND weight >= {SHORT_ROWS}").select(F.col("template").alias("of"), "keeper")
    gone = found.join(recurring, F.col("template") == F.col("of")).where("who > keeper").groupBy("who").agg(F.collect_set("line").alias("gone")).select(F.col("who").alias("from"), "gone")
    joined = docs.select(who.alias("who"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")).join(gone, F.col("who") == F.col("from"), "left")
    old = F.col("doc")["text"]
    left = F.filter(F.split(old, "\n", -1), lambda x, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), old).otherwise(F.array_join(left, "\n"))
    return joined.select("doc", text.alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("dropped"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) without lines that an earlier document has, and ``lines_dropped``.

    Earlier means a smaller doc_id; a row without an id is told by its text. Rows with the same
    id count as one document, and a line repeated within one document stays. A line of fewer than
    ``LEAST_WORDS`` words goes if at least ``SHORT_ROWS`` rows hold it. Null and empty texts stay
    as they are. A column ``lines_dropped`` that was there before is replaced.
    """
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "lines_dropped")]
    return _without(docs).select(*others, "text", F.col("dropped").alias("lines_dropped"))


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines, with the same columns.

    Where these are more than half of a text, it is a copy of other documents rather than one with
    lines in common. It stays whole, as a search for near duplicates can only tell a copy by all its text.
    """
    copy = 2 * F.length("text") < F.length(F.col("doc")["text"])
    text = F.when(copy, F.col("doc")["text"]).otherwise(F.col("text"))
    return _without(docs).select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were dropped."""
    return drop_recurring_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
