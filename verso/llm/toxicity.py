"""Toxicity scores of texts whose writers hide words from filters.

Hidden words are seen as ordinary ones sent through a noisy channel that swaps letters for
look-alikes (``m0r0n``), stretches them (``looooser``) or spreads them out (``s c u m``).
Every token that may show such a trace becomes a lattice of the letters that each character may
stand for; the Viterbi path under a character language model is the restored word. The
language model counts letter triples over the whole corpus, the classifier reads the text's
own words and the restored ones.

The classifier looks for words, and beginnings of words, that toxic texts of a labelled
sample have far more often than clean ones (G-test), and weighs them by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.linear import logistic
from verso.llm.tables import keep, table
from verso.llm.textbytes import LETTER, LOWER, NOT_SPACE, Spans, cuts, mix, text_bytes, words

SAMPLE = 3000  # labelled texts of each class to learn from, on average
SIGNIFICANT = 12.0  # least G of a feature
MAX_FEATURES = 1000  # those of the largest G
BEGINNINGS = (4, 5, 6, 8)  # bytes

# What a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
SWAP_COST, DROP_COST, REPEAT_COST = 0.7, 12.0, 0.7

_SWAPPED = np.zeros(256, dtype=bool)
_SWAPPED[[ord(c) for c in LOOKALIKES]] = True
CLOSING = "!.,;:?"  # punctuation that may follow a word
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[[ord(c) for c in CLOSING]] = True

LETTERS = 28  # a boundary, a to z, and any other letter
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[0x61:0x7B] = _CLASS[0x41:0x5B] = np.arange(1, 27)
_CLASS[0x80:] = 27


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Counts of neighbouring letter classes over all texts, as an array of LETTERS ** 3."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, dtype=np.int64)
        for batch in batches:
            for at, n in cuts(batch.column(0)):
                c = _CLASS[text_bytes(batch.column(0).slice(at, n))[0]]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    out = np.zeros(LETTERS**3)
    for triple, n in docs.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        out[triple] = n
    return out.reshape((LETTERS,) * 3)


def _letter(c: str) -> int:
    return _CLASS[ord(c)] if c < "\x80" else 27 if c.isalpha() else 0


@dataclass(frozen=True)
class Channel:
    """Restores hidden words; ``cost`` is the language model: -log P(letter | two before it)."""

    cost: np.ndarray

    @classmethod
    def learn(cls, triples: np.ndarray) -> Channel:
        smooth = triples + 0.1
        return cls(-np.log(smooth / smooth.sum(2, keepdims=True)))

    def restore(self, token: str, stretched: bool = True) -> str:
        """The likeliest word behind ``token``: the cheapest path through its lattice.

        Unless ``stretched``, repeated characters are all part of the word.
        """
        paths = {(0, 0): (0.0, "")}  # the two last letters' classes: (cost, letters so far)
        before = ""
        for c in token.lower().rstrip(CLOSING):
            readings = [(c, 0.0)] if _letter(c) else [(x, SWAP_COST) for x in LOOKALIKES.get(c, "")] + [("", DROP_COST if c in LOOKALIKES else 0.0)]
            if c == before and stretched:
                readings.append(("", REPEAT_COST))
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for x, paid in readings:
                    k = _letter(x) if x else 0
                    state = (b, k) if x else (a, b)
                    total = cost + paid + (self.cost[a, b, k] if x else 0.0)
                    if state not in new or total < new[state][0]:
                        new[state] = (total, text + x)
            paths, before = new, c
        return min((cost + self.cost[a, b, 0], text) for (a, b), (cost, text) in paths.items())[1]


def hidden(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of spans that may hide a word.

    These are tokens that mix letters and look-alikes, punctuation at the end aside, and
    stretches of three or more single letters, whatever stands between them.
    """
    start, end, text = words(data, offsets, NOT_SPACE)
    if not len(start):
        return start, end, text
    last = np.maximum.accumulate(np.where(_CLOSING[data], -1, np.arange(len(data))))
    stop = np.maximum(last[end - 1] + 1, start)
    holds = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[data])])[np.stack([start, stop])], axis=0)[0] > 0
    odd = holds(LETTER) & holds(_SWAPPED)
    a, b, of = words(data, offsets, LETTER | _SWAPPED)
    single = np.flatnonzero(b - a == 1)
    if not len(single):
        return start[odd], end[odd], text[odd]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(single) != 1) | (np.diff(of[single]) != 0)]))
    final = np.append(first[1:], len(single)) - 1
    long = final - first >= 2
    first, final = single[first[long]], single[final[long]]
    return np.concatenate([start[odd], a[first]]), np.concatenate([end[odd], b[final]]), np.concatenate([text[odd], of[first]])


def doubled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of tokens with a letter twice running, by habit or to hide a word."""
    start, end, text = words(data, offsets, NOT_SPACE)
    low = LOWER[data]
    twice = np.concatenate([[0], np.cumsum(LETTER[data[1:]] & (low[1:] == low[:-1]))])
    found = twice[end - 1] > twice[start] if len(start) else np.zeros(0, dtype=bool)
    return start[found], end[found], text[found]


def features(texts: pa.Array, restore) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the words and beginnings of words of each text, restored words included."""
    data, offsets = text_bytes(texts)
    found = []

    def add(data: np.ndarray, offsets: np.ndarray, of: np.ndarray) -> None:
        start, end, text = words(data, offsets, LETTER)
        spans = Spans(LOWER[data])
        found.append((of[text], spans.hash(start, end)))
        for n in BEGINNINGS:
            longer = end - start > n
            s = start[longer]
            found.append((of[text[longer]], spans.hash(s, s + n) ^ np.uint64(n)))

    add(data, offsets, np.arange(len(texts)))
    start, end, text = (np.concatenate(x) for x in zip(hidden(data, offsets), doubled(data, offsets), strict=True))
    if len(start):
        once = np.unique(mix(text.astype(np.uint64)) ^ Spans(LOWER[data]).hash(start, end), return_index=True)[1]
        start, end, text = start[once], end[once], text[once]
        whole = data.tobytes()
        restored = [restore(whole[a:b].decode("utf-8", "ignore")).encode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        add(np.frombuffer(b"".join(restored), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in restored])]).astype(np.int64), text)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


@dataclass(frozen=True)
class Model:
    """Known features in order of their hashes, their weights, and the intercept."""

    channel: Channel
    known: np.ndarray
    weights: np.ndarray
    base: float

    def present(self, texts: pa.Array, restore) -> tuple[np.ndarray, np.ndarray]:
        """(text, number of the known feature), each pair once."""
        text, h = features(texts, restore)
        if not len(self.known):
            return text[:0], text[:0]
        k = np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)
        hit = self.known[k] == h
        pairs = np.unique(text[hit] * len(self.known) + k[hit])
        return pairs // len(self.known), pairs % len(self.known)


def _restorer(channel: Channel):
    """Restored words by token; of one with look-alikes also the word that keeps its repeats (``a55``)."""

    @lru_cache(maxsize=100_000)
    def restore(token: str) -> str:
        word = channel.restore(token)
        return word if token.isalpha() else f"{word} {channel.restore(token, stretched=False)}"

    return restore


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from all texts of ``docs`` (doc_id, text), and from a sample of those in ``labels`` (doc_id, toxic).

    About ``sample`` labelled texts of each class are drawn. A document with several labels
    is toxic if one of them says so; null labels and ids count as none. With one class or no
    feature that tells the classes apart, every text gets the share of toxic labels.
    """
    channel = Channel.learn(letter_triples(docs))
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    number = dict(labels.groupBy("toxic").count().collect())
    shares = {k: min(1.0, sample / n) for k, n in number.items()}
    rate = number.get(1, 0) / max(1, sum(number.values()))
    empty = Model(channel, np.zeros(0, np.uint64), np.zeros(0), float(np.log((rate + 1e-3) / (1 - rate + 1e-3))))
    if len(number) < 2:
        return empty
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    drawn = labels.where(place < F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = _restorer(channel)
        for batch in batches:
            for at, n in cuts(batch.column("text")):
                text, h = features(batch.column("text").slice(at, n), restore)
                order = np.lexsort((h, text))
                text, h = text[order], h[order]
                new = np.concatenate([[True], (text[1:] != text[:-1]) | (h[1:] != h[:-1])])[: len(h)]
                text, h = text[new], h[new].view(np.int64)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(at, n), pa.ListArray.from_arrays(ends, h)], names=["toxic", "features"])

    rows = keep(docs.join(F.broadcast(drawn), "doc_id").select("text", "toxic").mapInArrow(run, "toxic int, features array<long>"), "labelled")
    have = dict(rows.groupBy("toxic").count().collect())
    if len(have) < 2:
        return empty
    n0, n1 = float(have[0]), float(have[1])
    a, b = F.col("a"), F.col("b")
    part = lambda x, of, share: F.when(x > 0, x * F.log(x / ((a + b) * share))).otherwise(0.0)
    g = 2 * (part(a, n1, n1 / (n0 + n1)) + part(b, n0, n0 / (n0 + n1)))
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").cast("double").alias("a"), F.sum(1 - F.col("toxic")).cast("double").alias("b"))
    best = counts.where((a / n1 > b / n0) & (g >= SIGNIFICANT)).orderBy(g.desc(), "feature").limit(MAX_FEATURES).select("feature").collect()
    if not best:
        return empty
    signed = [r[0] for r in best]
    known = np.sort(np.array(signed, dtype=np.int64).view(np.uint64))
    found = rows.select("toxic", F.array_intersect("features", F.lit(signed).cast("array<long>")).alias("features")).collect()
    x, y = np.zeros((len(found), len(known))), np.array([r.toxic for r in found], dtype=float)
    for i, r in enumerate(found):
        x[i, np.searchsorted(known, np.array(r.features, dtype=np.int64).view(np.uint64))] = 1
    w = logistic(x, y, np.where(y == 1, 1 / shares[1], 1 / shares[0]))
    return Model(channel, known, w[:-1], float(w[-1]))


def toxicity(text: Column, model: Model) -> Column:
    """A score from 0 to 1 for each text; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = _restorer(model.channel)
        for column in texts:
            out = np.full(len(column), model.base)
            for at, n in cuts(column):
                of, k = model.present(column.slice(at, n), restore)
                out[at: at + n] += np.bincount(of, model.weights[k], minlength=n)
            yield pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return score(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels.

    Each row gets a result, also with a null or repeated id; ``held_out`` tells whose labels
    the model may not have seen.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, data_dir, "labels").where(~_held_out()))
    return docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
