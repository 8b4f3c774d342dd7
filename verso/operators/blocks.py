"""Scores of many questions over an index, in blocks of documents.

A question for common words matches most documents, so questions have far more matches than the
index has postings. Postings are dealt into blocks by document. A block goes to one task or a few,
which share the questions: more blocks copy more questions and best hits, more tasks for a block copy
more postings, and ``dealing`` picks the cheapest mix. A task holds one block as sorted arrays, reads its questions one after
another and adds up the weights of a question's words in one array. Only what is asked for leaves
the task: totals, the best documents, or all hits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_POSTINGS = 2_000_000  # of one block, roughly
TASK_MATCHES = 10_000_000  # matches that are worth another task
TASKS = 64  # there are no more tasks than this, unless so many blocks are needed
OUT_ROWS = 200_000  # of one batch that leaves a task, roughly
TERM_GROUPS = 64
BITS = 2**28  # of terms and documents looked at together


class Block:
    """The postings of some documents: for each term its documents, ascending, and their weights."""

    def __init__(self, rows: list[pa.RecordBatch], digits: int | None, alone: bool):
        self.digits, self.alone = digits, alone
        self.merged = digits is None
        if not rows:
            self.place, self.docs = {}, None
            return
        held = pa.Table.from_batches(rows).combine_chunks()
        docs = pc.unique(held["doc"])
        self.docs = docs.take(pc.sort_indices(docs))
        self.code = pc.index_in(held["doc"], value_set=self.docs).to_numpy()
        weight = held["w"].to_numpy()
        self.empty = np.isnan(weight)  # from null
        self.weight, self.rows = np.where(self.empty, 0, weight), held["n"].to_numpy()
        term = held["t"].to_numpy()
        start = np.flatnonzero(np.diff(term, prepend=term[0] - 1))
        self.place = {t: slice(a, b) for t, a, b in zip(term[start].tolist(), start.tolist(), [*start[1:].tolist(), len(term)], strict=True)}
        self.total, self.times = np.zeros(len(self.docs)), np.zeros(len(self.docs), np.int32)
        self.known = np.zeros(len(self.docs), bool)
        self.bits = {}

    def hits(self, terms: list[int], every: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, score, rows) of the documents with any of the terms, or as many rows as terms, by document."""
        lists = [self.place[t] for t in terms if t in self.place]
        if not lists or every and len(lists) < len(terms) and not self.merged:
            return np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int32)
        if len(lists) == 1 and not self.merged:
            return self.code[lists[0]], self.weight[lists[0]], self.rows[lists[0]]
        if every and not self.merged:  # the shortest list tells which places of the others to look at
            found = self.code[min(lists, key=lambda s: s.stop - s.start)]
            for s in lists:
                docs = self.code[s]
                found = found[docs[np.minimum(np.searchsorted(docs, found), len(docs) - 1)] == found]
            at = [s.start + np.searchsorted(self.code[s], found) for s in lists]
            return found, sum(self.weight[a] for a in at), np.full(len(found), len(terms), np.int32)
        for s in lists:
            self.total[self.code[s]] += self.weight[s]
            self.times[self.code[s]] += self.rows[s]
        found = np.flatnonzero(self.times).astype(np.int32)
        score, times = self.total[found], self.times[found]
        self.total[found] = self.times[found] = 0
        if self.merged:  # a score without any weight is unknown
            for s in lists:
                self.known[self.code[s][~self.empty[s]]] = True
            score[~self.known[found]] = np.inf
            self.known[found] = False
            if every:
                whole = times == len(terms)
                return found[whole], score[whole], times[whole]
        return found, score, times

    def having(self, term: int) -> np.ndarray:
        """One bit for each document, set if it has the term. Those of common terms are kept."""
        bits = self.bits.get(term)
        if bits is None:
            docs = self.code[self.place[term]]
            marks = np.zeros(-(-len(self.docs) // 64) * 64, bool)
            marks[docs] = True
            bits = np.packbits(marks).view(np.uint64)
            if len(docs) * 64 > len(self.docs):
                self.bits[term] = bits
        return bits

    def rounded(self, score: np.ndarray) -> np.ndarray:
        if self.merged:
            return score
        return np.copysign(np.floor(np.abs(score) * 10**self.digits + 0.5), score)

    def best(self, score: np.ndarray, k: int) -> np.ndarray:
        """Places of the ``k`` best scores, ties to the first ones."""
        n = len(score)
        if n <= k:
            return np.arange(n)
        least = np.partition(score, n - k)[n - k]
        near = np.flatnonzero(score >= (least if self.merged else least - 2 * 10.0**-self.digits))
        return near[np.argsort(-self.rounded(score[near]), kind="stable")[:k]]


def counted(block: Block, asked: pa.Array, terms: pa.Array) -> Iterator[list]:
    """``totals`` of many questions at once, from one bit for each term and document."""
    lists = pc.split_pattern(terms, " ")
    at, term = lists.offsets.to_numpy(), pc.cast(lists.flatten(), pa.int64()).to_numpy()
    at = at - at[0]
    words = -(-len(block.docs) // 64)
    cut = np.searchsorted(at, np.arange(0, at[-1], max(1, BITS // (64 * words))))
    cuts = np.unique([0, *cut, len(asked)])
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        known, place = np.unique(term[at[a]:at[b]], return_inverse=True)
        none = np.zeros(words, np.uint64)
        bits = np.stack([block.having(t) if t in block.place else none for t in known.tolist()])[place]
        some, every = (np.bitwise_count(f.reduceat(bits, at[a:b] - at[a])).sum(axis=1, dtype=np.int64) for f in (np.bitwise_or, np.bitwise_and))
        found = np.flatnonzero(some)
        yield [asked[a:b].take(pa.array(found)), pa.array(some[found]), pa.array(every[found])]


def totals(block: Block, terms: list[int], every: bool, most: int, size: int) -> tuple:
    """How many documents have any of the terms, and how many have all."""
    _, _, rows = block.hits(terms, False)
    return (np.array([len(rows)]), np.array([np.count_nonzero(rows == len(terms))])) if len(rows) else ()


def hits(block: Block, terms: list[int], every: bool, most: int, size: int) -> tuple:
    """Every hit with its score and number of rows."""
    return block.hits(terms, every)


def best(block: Block, terms: list[int], every: bool, most: int, size: int) -> tuple:
    """The ``most`` best hits. The first one carries the number of hits and of their rows.

    If no other block has hits, only the last ``size`` ranks are needed, and ``skipped`` hits come before them.
    """
    found, score, rows = block.hits(terms, every)
    if not len(found):
        return ()
    skipped = most - size if block.alone else 0
    at = np.argsort(-block.rounded(score), kind="stable")[skipped:most] if skipped else block.best(score, most)
    first = np.arange(len(at)) == 0
    return found[at], score[at], first * len(found), first * rows.sum(dtype=np.int64), np.full(len(at), most), np.full(len(at), skipped)


def ranked(block: Block, terms: list[int], every: bool, most: int, size: int) -> tuple:
    """Every hit with its rank in the block, best first."""
    found, score, _ = block.hits(terms, every)
    order = np.argsort(-block.rounded(score), kind="stable")
    return found[order], score[order], np.arange(1, len(order) + 1, dtype=np.int32)


COLUMNS = {totals: "any long, every long", hits: "doc {doc}, score double, n_matched int",
           best: "doc {doc}, score double, hits long, rows long, most long, skipped long", ranked: "doc {doc}, score double, rank int"}


def _answers(kind: Callable, digits: int | None, alone: bool, size: int, names: list[str]):
    def out(block: Block, asked: list, found: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        arrays = [pa.array(c) for c in columns]
        if "doc" in names:
            arrays[0] = block.docs.take(arrays[0])
            arrays[1] = pa.array(columns[1], mask=np.isinf(columns[1]))
        ids = pa.array(asked).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
        return pa.RecordBatch.from_arrays([ids, *arrays], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, block, last = None, [], None, None
        for batch in batches:
            bucket, asks = batch["bucket"].to_numpy(), batch["t"].is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
                if a == b:
                    continue
                if bucket[a] != at:
                    at, held, block, last = bucket[a], [], None, None
                rows = batch.slice(a, b - a)
                if not asks[a]:
                    held.append(rows.select(["t", "doc", "w", "n"]))
                    continue
                if block is None:
                    block, held = Block(held, digits, alone), []
                if kind is totals and not block.merged:
                    if block.docs is not None:
                        yield from (pa.RecordBatch.from_arrays(found, names=names) for found in counted(block, rows["query_id"], rows["terms"]))
                    continue
                asked, found, n = [], [], 0
                for query, *question in zip(*(rows[c].to_pylist() for c in ("query_id", "terms", "all_terms", "most")), strict=True):
                    if question != last:  # equal ones stand together
                        terms, *how = last = question
                        answer = kind(block, [int(t) for t in terms.split()], *how, size)
                    if answer and len(answer[0]):
                        asked.append(query)
                        found.append(answer)
                        n += len(answer[0])
                    if n > OUT_ROWS:
                        yield out(block, asked, found)
                        asked, found, n = [], [], 0
                if found:
                    yield out(block, asked, found)

    return run


def numbered(terms: DataFrame) -> DataFrame:
    """Distinct terms (term, ..) with a number ``t`` of their own, the same in every run."""
    group = F.pmod(F.xxhash64("term"), F.lit(TERM_GROUPS))
    place = F.row_number().over(Window.partitionBy(group).orderBy("term"))
    return terms.withColumn("t", (place * TERM_GROUPS + group).cast("long"))


def dealing(least: int, tasks: int, postings: int, passed: int) -> tuple[int, int]:
    """How many blocks, and how many tasks share each, so that few rows are moved.

    Each share copies all ``postings``; each block gets every question and passes on its best hits, ``passed`` rows in all.
    """
    blocks = max(least, min(tasks, round(math.sqrt(postings * tasks / max(passed, 1)))))
    return blocks, -(-tasks // blocks)


def ask(kind: Callable, postings: Callable[[DataFrame], DataFrame], questions: DataFrame, doc: str,
        most: Column | None = None, size: int = 0, digits: int | None = None, block: int = BLOCK_POSTINGS, whole: bool = False) -> tuple[DataFrame, int]:
    """Answers of one ``kind`` to questions (query_id, terms, mode), by block, and the number of blocks.

    ``postings`` matches terms (term, ..) with the index: token, ``doc``, tfidf and the terms' other columns, one row
    for each token and document. A column ``n`` tells for how many rows of the index one stands. Scores are
    compared after rounding to ``digits``; without digits, a score without any weight is null and comes first.
    A block holds about ``block`` postings at most. With ``whole``, there are no more blocks than that needs.
    """
    terms = questions.select("query_id", F.explode("terms").alias("term"))
    times = terms.groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    n_postings, n_matches = postings(times).agg(F.count(F.lit(1)), F.sum("times")).first()
    least = 1 + n_postings // block
    tasks = max(least, min(TASKS, 1 + (n_matches or 0) // TASK_MATCHES))
    if whole:
        blocks, shares = least, -(-tasks // least)
    else:
        passed = questions.agg(F.sum((F.lit(0) if most is None else most) + F.lit(1))).first()[0] or 0
        blocks, shares = dealing(least, tasks, n_postings, passed)
    share = F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int")

    known = numbered(times.select("term"))
    asked = terms.join(known, "term").groupBy("query_id").agg(F.array_join(F.sort_array(F.collect_list("t")), " ").alias("terms"))  # text goes to Python faster than arrays
    needed = terms.select("term", share.alias("share")).distinct().join(known, "term")
    found = postings(needed)
    bucket = lambda of: (F.col("share") * blocks + of).cast("int").alias("bucket")
    kept = found.select(bucket(F.pmod(F.xxhash64(doc), F.lit(blocks))), "t", F.col(doc).alias("doc"), F.col("tfidf").cast("double").alias("w"),
                        (F.col("n") if "n" in found.columns else F.lit(1)).cast("int").alias("n"))
    facts = questions.select("query_id", (F.col("mode") != "or").alias("all_terms"), (F.lit(0) if most is None else most).cast("long").alias("most"))
    asks = asked.join(facts, "query_id").withColumn("share", share).withColumn("b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rows = kept.unionByName(asks.select(bucket(F.col("b")), "query_id", "terms", "all_terms", "most"), allowMissingColumns=True)
    dealt = rows.repartitionById(blocks * shares, F.col("bucket")).sortWithinPartitions("bucket", F.asc_nulls_last("t"), "doc", "terms", "all_terms", "most")
    types = dict(dealt.dtypes)
    schema = f"query_id {types['query_id']}, " + COLUMNS[kind].format(doc=types["doc"])
    names = [c.split()[0] for c in schema.split(", ")]
    return dealt.mapInArrow(_answers(kind, digits, blocks == 1, size, names), schema), blocks
