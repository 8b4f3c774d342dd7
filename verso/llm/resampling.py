"""Draw documents whose word features look like those of a target corpus.

Features are the words of a text and its runs of two words, hashed into buckets. A bucket's gain
is the log of how much likelier it is in the target, a document's weight is the mean gain of
its features, and noise from a Gumbel distribution turns the highest scores into a weighted
draw without replacement.

Corpora repeat their lines, so texts are cut at newlines and each different line is looked at
once. Its features are counted once and multiplied by its occurrences, and its gain is summed
once and handed to all documents with the line. A pair of words around a newline belongs to no
line; such seams are short segments of their own, with just that pair as their feature.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.tables import keep, table
from verso.llm.textbytes import ALNUM, LOWER, Spans, Sums, mix, slices, text_bytes, words
from verso.operators.join import join_spread
from verso.operators.rank import global_positions

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
PERCENT = 25

_SECOND = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)


class Segments:
    """All lines with words of a batch of texts, then the seams between them.

    ``text`` tells where a segment stands, ``keys`` are two hashes of it.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        start, end, text = words(data, offsets, ALNUM)
        self.n_words = np.bincount(text, minlength=len(texts))
        self._data = data = LOWER[data]
        line = np.concatenate([[0], np.cumsum(data == 0x0A)])[start]
        new = np.ones(len(start), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start))[: len(first)] - 1
        right = first[1:][text[first[1:]] == text[first[:-1]]]  # first words of lines with one before them
        left = right - 1
        # A segment is two spans: a line and nothing, or the words on both sides of a seam.
        none = np.zeros(len(first), dtype=np.int64)
        self._spans = [np.concatenate(x) for x in ((start[first], start[left]), (end[last], end[left]), (none, start[right]), (none, end[right]))]
        self.text, self.seam = text[np.concatenate([first, right])], np.arange(len(first) + len(right)) >= len(first)
        one, two = Spans(data), Sums(_SECOND[data])
        second = lambda a, b: mix(two.span(a, b) + (b - a).astype(np.uint64))
        a, b, c, d = self._spans
        self.keys = [mix(h(a, b) * np.uint64(3) + h(c, d)) for h in (one.hash, second)]

    def spelt(self, at: np.ndarray) -> list[bytes]:
        """The bytes of some segments, in lower case."""
        piece = lambda a, b: self._data[a:b].tobytes()
        return [piece(a, b) + (b" " + piece(c, d) if seam else b"") for a, b, c, d, seam in zip(*(x[at] for x in self._spans), self.seam[at], strict=True)]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of two kinds: a document with its number of words, and each segment that it has."""
    for batch in slices(batches, "text"):
        found, docs = Segments(batch.column("text")), batch.num_rows
        _, at, times = np.unique(mix(found.text.astype(np.uint64)) ^ found.keys[0], return_index=True, return_counts=True)
        of, none = pa.array(found.text[at]), lambda n: pa.nulls(n, pa.int64())
        row, doc_id = batch.column("row"), batch.column("doc_id")
        columns = [(row, row.take(of)), (doc_id, none(len(at))), (pa.array(found.n_words), none(len(at)))]
        columns += [(none(docs), pa.array(x)) for x in (*(k[at].view(np.int64) for k in found.keys), times)]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], names=["row", "doc_id", "n_words", "k0", "k1", "times"])


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different segment of a batch, with its bytes and occurrences."""
    for batch in slices(batches, "text"):
        found = Segments(batch.column("text"))
        _, at, times = np.unique(found.keys[0], return_index=True, return_counts=True)
        columns = [*(k[at].view(np.int64) for k in found.keys), times, found.seam[at]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(found.spelt(at), pa.binary())], names=["k0", "k1", "times", "seam", "bytes"])


@lru_cache(maxsize=4096)
def _behind(length: int) -> np.ndarray:
    """What a CRC-32 becomes when ``length`` bytes follow, as a table for each of its four bytes."""
    zeros = bytes(length)
    bits = [zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)]
    out = np.zeros((4, 256), dtype=np.uint32)
    for i, value in enumerate(bits):
        out[i // 8, np.arange(256) >> (i % 8) & 1 == 1] ^= np.uint32(value)
    return out


def feature_checksums(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, CRC-32 of each word, CRC-32 of it and the next word of the text); the last pair of a text is -1.

    Each different word is read once. The checksum of a pair follows from those of its words.
    """
    data, offsets = text_bytes(column)
    start, end, text = words(data, offsets, ALNUM)
    if not len(start):
        return (np.zeros(0, dtype=np.int64),) * 3
    _, at, of = np.unique(Spans(data).hash(start, end), return_index=True, return_inverse=True)
    own = np.array([zlib.crc32(data[a:b]) for a, b in zip(start[at], end[at], strict=True)], dtype=np.uint32)
    spaced = np.array([zlib.crc32(b" ", int(c)) for c in own], dtype=np.uint32)
    lengths, kind = np.unique((end - start)[at], return_inverse=True)
    tables = np.stack([_behind(int(n)) for n in lengths])
    x, y = spaced[of[:-1]], kind[of[1:]]
    pair = own[of[1:]]
    for i in range(4):
        pair = pair ^ tables[y, i, x >> np.uint32(8 * i) & np.uint32(255)]
    pairs = np.append(np.where(text[1:] == text[:-1], pair.astype(np.int64), -1), -1)
    return text, own[of].astype(np.int64), pairs


def _features(buckets: int):
    """The buckets of each segment's features, two bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            text, one, two = feature_checksums(batch.column("bytes"))
            seam = np.asarray(batch.column("seam").fill_null(False))[text]
            found = np.stack([np.where(seam, -1, one), two], axis=1).ravel()
            size = np.bincount(np.repeat(text, 2)[found >= 0], minlength=batch.num_rows)
            ends = pa.array(np.append(0, np.cumsum(2 * size)).astype(np.int32)).buffers()[1]
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, ends, pa.py_buffer((found[found >= 0] % buckets).astype(np.uint16).tobytes())])
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("k0", "k1", "times")), packed], names=["k0", "k1", "times", "buckets"])

    return run


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(segment, bucket) of all features."""
    data, offsets = text_bytes(column)
    return np.repeat(np.arange(len(column)), np.diff(offsets) // 2), np.frombuffer(data.tobytes(), dtype=np.uint16)


def _totals(buckets: int):
    """One row for each bucket that a task has met."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches, "buckets"):
            segment, bucket = _unpacked(batch.column("buckets"))
            np.add.at(total, bucket, np.asarray(batch.column("times"))[segment])
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    return run


def _gains(gain: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "buckets"):
            segment, bucket = _unpacked(batch.column("buckets"))
            sums = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(sums, segment, gain[bucket])
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("k0", "k1", "times")), pa.array(sums)], names=["l0", "l1", "in_all", "gain"])

    return run


def featured(texts: DataFrame, buckets: int) -> DataFrame:
    """The feature buckets of each different segment of ``texts`` (text)."""
    found = texts.select("text").mapInArrow(_different, "k0 long, k1 long, times long, seam boolean, bytes binary")
    different = found.groupBy("k0", "k1").agg(F.sum("times").alias("times"), F.max("seam").alias("seam"), F.max("bytes").alias("bytes"))
    return keep(different.mapInArrow(_features(buckets), "k0 long, k1 long, times long, buckets binary"), "features")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole corpus fall in each bucket."""
    found = features.select("times", "buckets").mapInArrow(_totals(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) by their likeness to ``target`` (text).

    Returns every row with its ``n_features``, ``weight`` and ``score`` (thousandths of a natural
    logarithm) and its ``rank`` in the draw, null if not drawn. Only texts with ``least_words``
    words can be drawn. A null text is an empty one and weighs 0. Rows with the same doc_id get
    the same noise and are drawn each for itself; a null doc_id has the noise of an empty one.
    Other columns are ignored. ``buckets`` may be 65,536 at most.
    """
    if not 0 < buckets <= 1 << 16:
        raise ValueError("buckets must lie between 1 and 65536")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = keep(rows.mapInArrow(_documents, "row long, doc_id long, n_words long, k0 long, k1 long, times long"), "segments")
    features = featured(docs, buckets)
    here = bucket_totals(features, buckets).astype(float)
    there = bucket_totals(featured(target, buckets), buckets).astype(float)
    gain = np.floor(1000 * np.log((there + 1) * (here.sum() + buckets) / ((here + 1) * (there.sum() + buckets)))).astype(np.int64)

    gains = features.mapInArrow(_gains(gain), "l0 long, l1 long, in_all long, gain long")
    lines = parts.where("k0 IS NOT NULL").select("row", F.col("k0").alias("l0"), F.col("k1").alias("l1"), "times")
    summed = join_spread(lines, gains, ["l0", "l1"], "in_all", ["row"]).select("row", (F.col("times") * F.col("gain")).alias("gain"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("n_words"))
    whole = parts.where("k0 IS NULL").select("row", F.lit(0).cast("long").alias("gain"), "doc_id", "n_words").union(summed)
    weighed = whole.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("gain").alias("gain"))
    n = F.greatest(2 * F.col("n_words") - 1, F.lit(0))
    weight = F.when(n > 0, F.expr("(gain - pmod(gain, 2 * n_words - 1)) div (2 * n_words - 1)")).otherwise(0)
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = keep(weighed.select("row", "doc_id", n.alias("n_features"), weight.cast("long").alias("weight"), (F.col("n_words") >= least_words).alias("able"), noise.alias("noise"))
                  .withColumn("score", F.col("weight") + F.col("noise")), "scores")
    drawn = scored.where("able").count() * percent // 100
    placed = global_positions(scored, [F.desc("able"), F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("row")], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn for their likeness to the benchmark."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
