"""Find benchmark passages in documents: a set join on the rarest shingle of each passage.

Every item is cut into windows of consecutive words, and a document that holds a window
holds all of its shingles. So one shingle is enough to find the window, and the rarest finds
the fewest places for nothing. The corpus decides what is rare: a first pass counts the
items' shingles in the documents, which also settles every window with a shingle that no
document has. The second pass looks for the chosen shingles, keeps only places where the
whole window fits between the document's ends, and compares all its words.

Only places that pass a bitmap of the wanted shingles leave a task. The bitmap has a fixed
largest size; a benchmark too large for it lets more places through to the join, which
decides alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verso.llm.bitmap import bitmap, contains
from verso.llm.tables import keep, table
from verso.llm.textbytes import ALNUM, LOWER, Spans, grams, slices, text_bytes, words

WINDOW = 10
SHINGLE = 4


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    start, end, text = words(data, offsets, ALNUM)
    return Spans(LOWER[data]).hash(start, end), text


def _windows(window: int, shingle: int):
    """The windows of each item, with their words and shingles as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            h, text = _word_hashes(batch.column("text"))
            counts = np.bincount(text, minlength=batch.num_rows)
            rows, found, parts = [], [], []
            for i, (at, n) in enumerate(zip((np.cumsum(counts) - counts).tolist(), counts.tolist(), strict=True)):
                size = min(window, n)
                g, _ = grams(h[at: at + n], text[at: at + n], min(shingle, max(1, size)))
                for k in range(n - size + 1 if n else 0):
                    rows.append(i)
                    found.append(h[at + k: at + k + size].view(np.int64))
                    parts.append(g[k: k + size - min(shingle, size) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows, pa.int64())), pa.array(found, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int64()))],
                names=["item_id", "words", "shingles"])

    return run


def _wanted(h: np.ndarray, text: np.ndarray, sizes: list[int], filter_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, first word) of the places whose shingle may be one of the bitmap's."""
    out = []
    for size in sizes:
        g, at = grams(h, text, size)
        hit = contains(filter_, g)
        out.append((g[hit], at[hit]))
    return np.concatenate([g for g, _ in out]), np.concatenate([at for _, at in out])


def _count(sizes: list[int], filter_):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            g, _ = _wanted(*_word_hashes(batch.column("text")), sizes, filter_.value)
            g, n = np.unique(g, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(g.view(np.int64)), pa.array(n.astype(np.int64))], names=["shingle", "n"])

    return run


def _places(sizes: list[int], filter_, window: int):
    """A row for each document, and one for each place of a wanted shingle with the words around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            h, text = _word_hashes(batch.column("text"))
            n = np.bincount(text, minlength=batch.num_rows)
            first = np.cumsum(n) - n
            g, at = _wanted(h, text, sizes, filter_.value)
            doc = text[at]
            a = np.maximum(at - window + 1, first[doc])
            b = np.minimum(at + window, first[doc] + n[doc])
            ends = np.concatenate([np.zeros(batch.num_rows + 1, dtype=np.int64), np.cumsum(b - a)])
            inside = np.arange(ends[-1]) - np.repeat(ends[batch.num_rows:-1], b - a) + np.repeat(a, b - a)
            of = np.concatenate([np.arange(batch.num_rows), doc])
            none = np.zeros(batch.num_rows, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + of), batch.column("doc_id").take(pa.array(of)), pa.array(n[of]),
                 pa.array(np.concatenate([none, g.view(np.int64)]), mask=np.arange(len(of)) < batch.num_rows),
                 pa.array(np.concatenate([none, at - first[doc]])), pa.array(np.concatenate([none, a - first[doc]])),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(h[inside].view(np.int64)))],
                names=["row", "doc_id", "n_words", "shingle", "at", "from", "around"])
            row += batch.num_rows

    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), what it shares with ``items`` (item_id, text).

    Words are runs of ASCII letters (case ignored), digits and non-ASCII characters. A window
    is ``window`` consecutive words of an item, or a shorter item's words. ``n_hit`` counts the
    document's words inside any occurrence of a window, ``items`` lists the items they come
    from, sorted as strings. Null and empty texts have no words and no hits; repeated rows get
    a result each, repeated items count once, and an item without an id hits but isn't
    listed. Without items nothing is hit. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = keep(items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _windows(window, shingle), "item_id string, words array<long>, shingles array<long>").distinct(), "windows")
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle)).alias("n")).distinct().collect()) or [shingle]
    parts = windows.select("words", F.posexplode("shingles").alias("offset", "shingle")).distinct()

    wanted = parts.select("shingle").distinct()
    seen = docs.mapInArrow(_count(sizes, spark.sparkContext.broadcast(bitmap(wanted, "shingle"))), "shingle long, n long")
    frequency = seen.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = keep(
        parts.join(frequency, "shingle", "left").groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("r"))
        .where("r.n > 0").select("words", F.col("r.shingle").alias("key"), F.col("r.offset").alias("offset")), "rarest")

    chosen = spark.sparkContext.broadcast(bitmap(rarest.select("key").distinct(), "key"))
    places = keep(docs.mapInArrow(_places(sizes, chosen, window), "row long, doc_id long, n_words long, shingle long, at long, "
                                  "`from` long, around array<long>"), "places")
    begin = F.col("at") - F.col("offset")
    fits = (begin >= F.col("from")) & (begin + F.size("words") <= F.col("from") + F.size("around"))
    same = F.slice("around", F.when(fits, begin - F.col("from") + 1).otherwise(1).cast("int"), F.size("words")) == F.col("words")
    hits = keep(places.where("shingle IS NOT NULL").join(rarest, F.col("shingle") == F.col("key")).where(fits & same)
                .select("row", begin.alias("begin"), (begin + F.size("words")).alias("end"), "words"), "hits")

    before = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    covered = hits.select("row", "begin", "end").distinct().select("row", new.alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))
    named = hits.select("row", "words").distinct().join(windows.select("item_id", "words"), "words").select("row", "item_id").distinct()
    listed = named.groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    return (
        places.where("shingle IS NULL").select("row", "doc_id", "n_words")
        .join(covered.join(listed, "row", "left"), "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that the benchmark's items hold, and the items' digest."""
    found = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with ``items``, with all their columns.

    Equal texts have equal hits, so texts are matched by a digest; repeated or null ids don't
    matter.
    """
    digest = F.xxhash64("text", F.length("text"))
    hits = benchmark_hits(docs.select(digest.alias("doc_id"), "text"), items).where("n_hit > 0").select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hits, F.xxhash64(docs["text"], F.length(docs["text"])) == hits["hit"], "left_anti")
