"""Remove long byte strings that occur more than once, with a levelled family of suffix arrays.

A suffix array of every position would hold many times the text. This one is sparse: of each
400 bytes, the 64-byte string with the least hash is the anchor, so equal 400-byte strings
have equal anchors at equal places, and only suffixes that start at anchors are kept, about one
in 170 positions, in the order of their first 64 bytes' hashes.

Texts arrive in batches. A batch's suffixes are merge-scanned against each level of the family
for shared anchors, then become a level themselves; two levels of equal size merge into one
of twice the size, so there are never more than the logarithm of the number of batches.

Shared anchors are then judged exactly, on the whole strings around them, in three steps: all
strings of an anchor at once, blocks of sixteen, single strings. Each step settles what occurs
twice as a whole, and passes on only one of each different kind where kinds may overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.bitmap import bitmap, contains
from verso.llm.tables import keep, table
from verso.llm.textbytes import Spans, mix, slices, text_bytes

LENGTH = 400
ANCHOR = 64
STEP = 16
BATCHES = 4


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchored(texts: pa.Array, length: int) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the bytes, their offsets, and for each run of strings with one anchor: text, anchor, first and last start."""
    data, offsets = text_bytes(texts)
    spans, none = Spans(data), np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return spans, offsets, none, none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    order = (spans.hash(at, at + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)  # of equals, the first
    anchor = (_least(order, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(anchor)]
    inside = start + length <= offsets[text + 1]
    start, text, anchor = start[inside], text[inside], anchor[inside]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])[: len(start)])
    last = np.append(new[1:], len(start)) - 1 if len(new) else new
    return spans, offsets, text[new], anchor[new], start[new], start[last]


def _suffixes(length: int):
    """The anchors of a batch, with how often they occur in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, _, _, anchor, _, _ = anchored(batch.column("text"), length)
            key, n = np.unique(spans.hash(anchor, anchor + ANCHOR), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["suffix", "n"])

    return run


class SuffixFamily:
    """Levels of suffixes, each of a size class of its own."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels: dict[int, DataFrame] = {}

    def add(self, texts: DataFrame) -> DataFrame:
        """Take in a batch (text); return the ``suffix`` keys it repeats or shares with the levels."""
        found = texts.select("text").mapInArrow(_suffixes(self.length), "suffix long, n long")
        new = keep(found.groupBy("suffix").agg(F.sum("n").alias("n")).sortWithinPartitions("suffix"), "suffixes")
        shared = new.where("n > 1").select("suffix")
        for level in self.levels.values():
            shared = shared.union(level.join(new.select("suffix"), "suffix").select("suffix"))
        shared = keep(shared.distinct(), "shared")
        size = 0
        while size in self.levels:
            both = self.levels.pop(size).union(new)
            new, size = both.groupBy("suffix").agg(F.sum("n").alias("n")).sortWithinPartitions("suffix"), size + 1
        self.levels[size] = keep(new, "level") if size else new
        return shared


def _place(ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of a place in a text."""
    return mix(ids.view(np.uint64) ^ mix(start.astype(np.uint64) + np.uint64(1)))


def _strings(length: int, anchors, runs=None, blocks=None):
    """Strings around wanted anchors.

    ``part`` is what strings must share to be equal, ``whole`` a hash of all their bytes, ``first``
    and ``last`` are their starts. With ``anchors`` alone, a row is a run of strings with one
    anchor; with ``runs``, a block of starts in a wanted run; with ``blocks`` too, a single string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column("id").to_numpy()
            spans, offsets, text, anchor, first, last = anchored(batch.column("text"), length)
            part = spans.hash(anchor, anchor + ANCHOR)
            hit = contains(anchors.value, part)
            if runs is not None:
                hit &= contains(runs.value, _place(ids[text], first - offsets[text]))
            text, anchor, first, last, part = (x[hit] for x in (text, anchor, first, last, part))
            if runs is not None:
                near, far = (anchor - last) // STEP, (anchor - first) // STEP  # blocks by distance from the anchor
                n = far - near + 1
                of = np.repeat(np.arange(len(n)), n)
                a = anchor[of] - (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + near[of]) * STEP
                text, first, last = text[of], np.maximum(first[of], a - STEP + 1), np.minimum(last[of], a)
                part = spans.hash(np.maximum(a, 0), np.minimum(a - STEP + 1 + length, len(spans)))  # the bytes in all strings of a block
            whole = spans.hash(first, last + length)
            if blocks is not None:
                hit = contains(blocks.value, _place(ids[text], first - offsets[text]))
                n = (last - first + 1)[hit]
                text, whole = np.repeat(text[hit], n), np.repeat(whole[hit], n)
                first = last = np.repeat(first[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                part = spans.hash(first, first + length)
            first, last = first - offsets[text], last - offsets[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text]), *(pa.array(x.view(np.int64)) for x in (_place(ids[text], first), part, whole, first, last))],
                names=["id", "place", "part", "whole", "first", "last"])

    return run


_STRINGS = "id long, place long, part long, whole long, first long, last long"


def _twice(strings: DataFrame) -> DataFrame:
    """Rows that occur elsewhere as a whole."""
    twice = strings.groupBy("whole").count().where("count > 1").select(F.col("whole").alias("of"))
    return strings.join(twice, F.col("whole") == F.col("of")).select("id", "first", "last")


def _open(strings: DataFrame) -> DataFrame:
    """One place of each different whole, where several share a part."""
    kinds = strings.groupBy("part", "whole").agg(F.min("place").alias("place"))
    several = kinds.groupBy("part").count().where("count > 1").select(F.col("part").alias("of"))
    return kinds.join(several, F.col("part") == F.col("of")).select("place")


def repeated_strings(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """(id, first, last): starts of all strings of ``length`` bytes in ``docs`` (id, text) that start anywhere else too.

    ``id`` must tell texts apart; rows with equal texts may share it.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    family, shared = SuffixFamily(length), None
    for i in range(batches):
        found = family.add(docs.where(F.pmod("id", F.lit(batches)) == i))
        shared = found if shared is None else shared.union(found)
    anchors = broadcast(bitmap(shared.distinct(), "suffix"))
    runs = keep(docs.mapInArrow(_strings(length, anchors), _STRINGS), "runs")
    open_runs = broadcast(bitmap(_open(runs), "place"))
    blocks = keep(docs.mapInArrow(_strings(length, anchors, open_runs), _STRINGS).distinct(), "blocks")
    open_blocks = broadcast(bitmap(_open(blocks), "place"))
    strings = docs.mapInArrow(_strings(length, anchors, open_runs, open_blocks), _STRINGS).select("id", "part", "whole", "first").distinct()
    strings = keep(strings, "strings")
    several = strings.groupBy("part").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a <> b").select(F.col("part").alias("of"))
    single = strings.join(several, F.col("part") == F.col("of")).select("id", "first", F.col("first").alias("last"))
    return _twice(runs).union(_twice(blocks)).union(single)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = (text or "").encode()
                kept, at, removed, n = [], 0, 0, 0
                for s in spans or ():
                    a, b = s["first"], s["last"] + length
                    if a > at or not n:
                        kept.append(data[at:a])
                        n, at = n + 1, a
                    removed, at = removed + max(0, b - at), max(at, b)
                kept.append(data[at:])
                rows.append((len(data), removed, n, hashlib.sha256(b"".join(kept)).hexdigest(), b"".join(kept)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the bytes of repeated strings: sizes, digest and the bytes left.

    Every occurrence goes, also the first, and those within one document. A null text is an
    empty one. Each row gets a result, also with a null or repeated id. What is left are
    bytes, as a string may start inside a character. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("id"), "text")
    found = repeated_strings(texts.select("id", "text"), length)
    spans = found.distinct().groupBy("id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans")).select(F.col("id").alias("of"), "spans")
    joined = texts.join(spans, F.col("id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice in the corpus."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept")
