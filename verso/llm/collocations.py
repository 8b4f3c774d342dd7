"""Phrases whose words stand together far more often than alone, for each language.

All counts live in one weighted acyclic automaton, kept as a table of arcs. A state is a run of
words read so far, an arc reads one more word, and its weight is the number of times the whole
run occurs. Tasks sort the n-grams of a batch of texts and build the arcs of each n-gram's last
word, so that equal ones become one arc with a sum. The batches' automata are united by
adding up the weights of equal arcs, dealt over the tasks by their state.

The automaton grows by a level at a time: words, pairs, triples. A run that occurs often
enough has parts that do too, so a level only reads on where the one before it is frequent. To
score a phrase, its parts are looked up by following their own arcs from the start, which
joins the table of arcs with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.bitmap import bitmap, contains
from verso.llm.tables import keep, table
from verso.llm.textbytes import LOWER, Spans, mix, slices, text_bytes, words
from verso.operators.join import join_spread
from verso.operators.rank import page_within_groups

LEAST = 10  # occurrences of a phrase
TOP = 2000
COVERED = 50  # percent of a phrase's places that lie in a longer one
UNKNOWN = "und"

BREAK = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
INSIDE = ~BREAK & ~np.isin(np.arange(256), [*b" \t"])


def pieces(texts: pa.Array, language: np.ndarray) -> tuple[np.ndarray, ...]:
    """(bytes, start, end, text, word, piece) of all words; equal words of one language have equal numbers."""
    data, offsets = text_bytes(texts)
    start, end, text = words(data, offsets, INSIDE)
    word = mix(Spans(LOWER[data]).hash(start, end) + language.view(np.uint64)[text])
    piece = np.concatenate([[0], np.cumsum(BREAK[data])])[start] + text  # both only grow
    return LOWER[data], start, end, text, word, piece


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arcs from the first state: words with their spelling."""
    for batch in slices(batches, "text"):
        data, start, end, text, word, _ = pieces(batch.column("text"), np.asarray(batch.column("l")))
        found, at, n = np.unique(word, return_index=True, return_counts=True)
        spelt = pa.array([data[a:b].tobytes() for a, b in zip(start[at], end[at], strict=True)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(text[at])), spelt, pa.array(n)], names=["w", "lang", "word", "n"])


def state(*read: np.ndarray) -> np.ndarray:
    """The number of the state reached by reading these words."""
    out = read[0]
    for w in read[1:]:
        out = mix(out * np.uint64(3) + w)
    return out


def _arcs(length: int, frequent):
    """The arcs that read the last word of each run of ``length`` words whose parts may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, _, _, _, word, piece = pieces(batch.column("text"), np.asarray(batch.column("l")))
            n = max(0, len(word) - length + 1)
            shorter = state(*(word[i: len(word) - length + 2 + i] for i in range(length - 1))) if n else word[:0]
            often = contains(frequent.value, shorter.view(np.int64))
            at = np.flatnonzero((piece[:n] == piece[len(piece) - n:]) & often[:n] & often[1: n + 1])
            reached = state(*(word[at + i] for i in range(length)))
            _, first, times = np.unique(reached, return_index=True, return_counts=True)
            at = at[first]
            columns = {f"w{i}": word[at + i] for i in range(length)} | {"state": reached[first]}
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns.values()), pa.array(times)], names=[*columns, "n"])

    return run


def _part(counts: DataFrame, words_: list[str], as_: str) -> DataFrame:
    """A level of the automaton as a lookup from these words of a phrase to the weight ``as_``."""
    return counts.select(*[F.col(c).alias(w) for c, w in zip(counts.columns, words_, strict=False)], F.col("n").alias(as_))


def scored(runs: DataFrame, length: int, one: DataFrame, two: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of runs (w0, w1, .., a), by the cut with the lowest score."""
    read = [f"w{i}" for i in range(length)]
    for i, w in enumerate(read):
        spelt = one.select(F.col("w").alias(w), F.col("n").alias(f"n{i}"), F.col("word").alias(f"t{i}"), *([F.col("lang")] if i == 0 else []))
        runs = join_spread(runs, spelt, [w], f"n{i}", [*read])
    cuts = [("n0", "n1")]
    if length == 3:
        runs = join_spread(runs, _part(two, read[1:], "after"), read[1:], "after", read)
        runs = join_spread(runs, _part(two, read[:2], "before"), read[:2], "before", read)
        cuts = [("n0", "after"), ("before", "n2")]
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    score = lambda l, r: F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), exact(l) * exact(r))
    cut = F.array_min(F.array(*[F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r")) for k, (l, r) in enumerate(cuts)]))
    phrase = F.concat_ws(" ", *[F.col(f"t{i}").cast("string") for i in range(length)])
    return runs.select("lang", phrase.alias("phrase"), "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def phrases(docs: DataFrame, least: int = LEAST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of two and three words of each language in ``docs`` (text, lang).

    A-Z is lower-cased, and phrases stay between punctuation marks and line ends. A phrase
    occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times; the
    cut with the lowest score ``1,000,000 a a / (l r)`` counts. Phrases of which ``covered``
    percent of the places lie in one longer phrase are left out. ``n`` is the number of words
    of the language, and a null language is ``und``. Null and empty texts have no words. Repeated
    rows count as often as they stand there. Other columns are ignored.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("l"))
    all_words = keep(texts.mapInArrow(_words, "w long, lang string, word binary, n long").groupBy("w", "lang", "word").agg(F.sum("n").alias("n")), "words")
    one = all_words.where(F.col("n") >= least)

    def level(length: int, before: DataFrame, number: str) -> DataFrame:
        read = [f"w{i}" for i in range(length)]
        found = texts.mapInArrow(_arcs(length, broadcast(bitmap(before, number))), ", ".join(f"{c} long" for c in [*read, "state", "n"]))
        united = found.groupBy(*read).agg(F.sum("n").alias("n"), F.first("state").alias("state"))
        return keep(united.where(F.col("n") >= least), f"level-{length}")

    two = level(2, one, "w")
    three = level(3, two, "state")
    longer = three.select("w0", "w1", "n").union(three.select("w1", "w2", "n")).groupBy("w0", "w1").agg(F.max("n").alias("most"))
    alone = two.select("w0", "w1", F.col("n").alias("a")).join(longer, ["w0", "w1"], "left").where(f"most IS NULL OR 100 * most < {covered} * a").drop("most")
    runs = scored(alone, 2, one, two).union(scored(three.select("w0", "w1", "w2", F.col("n").alias("a")), 3, one, two))
    best = page_within_groups(runs, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], F.lit(1), F.lit(top), tie_free="phrase")
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases(table(spark, data_dir, "documents"))
