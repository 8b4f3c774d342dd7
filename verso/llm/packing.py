"""Pack documents into fixed-length token sequences whose sources keep to target shares.

Each source is a queue of tokens. Deficit round-robin serves the queues a quantum at a
time: with every window a queue is owed tokens by its share of the corpus, it is served
when half a quantum is owed, and what it is owed or has had too much carries over to the
next window. Unless targets are given, the shares are those of the corpus, so all queues run dry
together. The k-th quantum of a queue that is due n of them is served at time (2k + 1) / 2n, so
its place among all quanta follows from the queues' lengths alone: each task places its own
documents, and deficits carry across tasks without any of them waiting for another.

There may be millions of sources. Those with the same number of quanta form one stream, to which each
gives a quantum in turn, and the streams are what is served. Streams are few: ``g`` different numbers
of quanta take at least ``g * g / 2`` quanta.

Steps: tokenize once and store the ids; sum the tokens of each source in each task's
output; turn these sums into the place where each task's documents start in their queue;
cut the stored documents into pieces. Only lengths are shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verso.llm.tables import keep, table
from verso.llm.textbytes import slices

SEQUENCE = 2048
QUANTUM = 256
END = 1  # id that ends each document
VOCABULARY = "byte_bpe_50k.json"

# The vocabulary's way to split text into pieces, without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, with the same ids from a faster encoder.

    The file's added tokens are special ones here: where a text holds one, it is a single id.
    The file writes bytes as printable characters: those that are printable in Latin-1 as
    themselves, the others from U+0100 on.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, added = file["model"], {t["content"]: t["id"] for t in file["added_tokens"]}
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if all(c in byte for c in t)}
    for t in added:
        ranks.pop(t.encode(), None)
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def _tokenize(path: str):
    """Each document's ids, and where it starts among this task's documents of its source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, used = partial(encoding(path).encode, allowed_special="all"), TaskContext.get().partitionId(), {}
        for batch in slices(batches, "text"):
            ids, starts, lengths = [], [], []
            keys = batch.column("queue").to_pylist()
            for text, key in zip(batch.column("text").to_pylist(), keys, strict=True):
                tokens = np.array([*encode(text or ""), END], dtype=np.uint16)
                ids.append(tokens.tobytes())
                starts.append(used.get(key, 0))
                lengths.append(len(tokens))
                used[key] = starts[-1] + len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.string()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "queue", "part", "start", "n", "ids"],
            )

    return run


@dataclass(frozen=True)
class Streams:
    """Queues joined into streams: ``queues`` of them with ``quanta`` each, the last ones holding ``last`` tokens in all.

    ``pace`` is how many quanta the stream is due while the whole corpus is served.
    """

    queues: np.ndarray
    quanta: np.ndarray
    last: np.ndarray
    pace: np.ndarray
    quantum: int

    @property
    def lengths(self) -> np.ndarray:
        return (self.quanta - 1) * self.queues * self.quantum + self.last


def served_before(k: np.ndarray, queue: np.ndarray, lengths: np.ndarray, quantum: int, pace: np.ndarray | None = None) -> np.ndarray:
    """Tokens that all queues have been served when the k-th quantum of ``queue`` is.

    ``lengths`` are the queues' tokens, and ``pace`` their due quanta if not as many as they
    have. Of quanta due at the same time the lower queue's comes first. The products may pass 64
    bits: the quotient is then estimated, and its remainder, which fits, corrects it.
    """
    n = -(-lengths // quantum)
    pace = n if pace is None else pace
    own, odd, total = pace[queue], 2 * k + 1, np.zeros(len(k), dtype=np.int64)
    for other in np.flatnonzero(n):
        due = odd.astype(np.longdouble) * pace[other] / own
        dry = due > 2 * n[other] + 1
        times = np.where(dry, 0, due).astype(np.int64)
        with np.errstate(over="ignore"):
            rest = odd * pace[other] - times * own
        times += rest // own
        times -= (rest % own == 0) & (other >= queue)  # due at the same time, but later
        total += np.where(dry, lengths[other], np.minimum(np.minimum((times + 1) // 2, n[other]) * quantum, lengths[other]))
    return total


def _by_quantum(start: np.ndarray, end: np.ndarray, quantum: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges at multiples of ``quantum``: (range, quantum, start, end) of each part."""
    first = start // quantum
    count = (end - 1) // quantum - first + 1
    of = np.repeat(np.arange(len(start)), count)
    k = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + first[of]
    return of, k, np.maximum(start[of], k * quantum), np.minimum(end[of], (k + 1) * quantum)


def cut(start: np.ndarray, n: np.ndarray, place: np.ndarray, last_before: np.ndarray, streams: Streams, sequence: int):
    """Pieces of documents that take ``[start, start + n)`` of their queue.

    ``place`` is how many queues come before a document's own, over all streams, and
    ``last_before`` what their last quanta hold. Returns (document, start in it, length, place among
    all tokens); no piece crosses a sequence's end, and neighbours in the same sequence are one piece.
    """
    quantum = streams.quantum
    queues, last = (np.cumsum(x) - x for x in (streams.queues, streams.last))
    stream = np.searchsorted(queues, place, side="right") - 1
    ahead, ahead_last = place - queues[stream], last_before - last[stream]
    doc, k, a, b = _by_quantum(start, start + n, quantum)
    own = stream[doc]
    turn = np.where(k == streams.quanta[own] - 1, ahead_last[doc], ahead[doc] * quantum)
    x = k * streams.queues[own] * quantum + turn + a - k * quantum  # where the part starts in its stream
    part, k, y, end = _by_quantum(x, x + b - a, quantum)
    at = served_before(k, own[part], streams.lengths, quantum, streams.pace) + y - k * quantum
    doc, a = doc[part], a[part] + y - x[part]
    b = a + end - y
    split = np.flatnonzero(at // sequence != (at + b - a - 1) // sequence)  # quanta are shorter than sequences
    middle = a[split] + sequence - at[split] % sequence
    doc, a, b, at = (np.concatenate(x) for x in (
        (doc, doc[split]), (a, middle), (b, b[split]), (at, at[split] + middle - a[split])))
    b[split] = middle
    order = np.lexsort((a, doc))
    doc, a, b, at = doc[order], a[order], b[order], at[order]
    joined = (doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + b[:-1] - a[:-1]) & (at[1:] % sequence != 0)
    head = np.flatnonzero(np.concatenate([[True], ~joined]))
    tail = np.append(head[1:], len(doc)) - 1
    return doc[head], a[head] - start[doc[head]], b[tail] - a[head], at[head]


def _pieces(streams: Streams, sequence: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            start, n, place, last_before = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "n", "place", "last_before"))
            doc, a, length, at = cut(start, n, place, last_before, streams, sequence)
            ids = [np.frombuffer(x, dtype=np.uint16).astype("<u4") for x in batch.column("ids").to_pylist()]
            crc = [zlib.crc32(ids[d][x: x + y]) for d, x, y in zip(doc.tolist(), a.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(a), pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(n[doc]), pa.array(at // sequence), pa.array(at % sequence), batch.column("queue").take(pa.array(doc))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"],
            )

    return run


def _in_order(queues: DataFrame) -> DataFrame:
    """``queues`` with ``place``, how many come before each, and ``last_before``, the sum of their ``last``.

    They are sorted over all tasks. Each slice adds up its own, and then what the slices before it hold.
    """
    order = ["target", "quanta", "queue"]
    sliced = keep(queues.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "queues")
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    sums = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"), F.sum("last").alias("held"))
    slices_before = before().orderBy("slice")  # one row for each slice
    sums = sums.select(F.col("slice").alias("of"), total("rows", slices_before).alias("rows"), total("held", slices_before).alias("held"))
    here = before("slice").orderBy(*order)
    return sliced.withColumn("n_here", total(F.lit(1), here)).withColumn("last_here", total("last", here)).join(
        F.broadcast(sums), F.col("slice") == F.col("of")).select(
        "queue", (F.col("n_here") + F.col("rows")).alias("place"), (F.col("last_here") + F.col("held")).alias("last_before"))


def pack(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, quantum: int = QUANTUM, shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text, source) with their place in the packed sequences.

    Every token of every row lies in exactly one piece, also of repeated rows and repeated
    or null ids; a null or empty text is its end token alone. A null source is a queue of its
    own. Only the last sequence needs padding. An empty table gives no pieces. Other columns
    are ignored. ``vocabulary`` is the path of a ``tokenizers`` file on every machine.

    ``shares`` gives sources another share of each window than they have of all tokens; the others
    keep theirs, and what a window holds is in proportion. Once a source runs dry the rest fill
    the windows in the same proportion.
    """
    if not 0 < quantum < sequence:
        raise ValueError("a quantum is shorter than a sequence")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), F.col("source").cast("string").alias("queue"))
    tokens = keep(rows.mapInArrow(_tokenize(vocabulary), "doc_id long, queue string, part int, start long, n long, ids binary"), "tokens")
    parts = tokens.groupBy("part", "queue").agg(F.sum("n").alias("n"))
    quanta = F.ceil(F.col("n") / quantum)
    target = F.create_map(*[F.lit(x) for item in shares.items() for x in item])[F.col("queue")] if shares else F.lit(None)
    queues = parts.groupBy("queue").agg(F.sum("n").alias("n")).select(
        "queue", target.cast("double").alias("target"), quanta.alias("quanta"), (F.col("n") - (quanta - 1) * quantum).alias("last"))
    found = queues.groupBy("target", "quanta").agg(F.count(F.lit(1)), F.sum("last")).orderBy("target", "quanta").collect()  # one row a stream
    count, held, last = (np.array([r[i] for r in found], dtype=np.int64) for i in (2, 1, 3))
    due = -(-((held - 1) * count * quantum + last) // quantum)
    pace = [d if r[0] is None else max(1, round(r[0] * r[2] * int(due.sum()))) for r, d in zip(found, due.tolist(), strict=True)]
    streams = Streams(count, held, last, np.array(pace, dtype=np.int64), quantum)

    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    based = parts.select("part", "queue", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    places = _in_order(queues).withColumnRenamed("queue", "name")
    bases = keep(based.join(places, F.col("queue").eqNullSafe(F.col("name"))).select(
        F.col("part").alias("of_part"), F.col("queue").alias("of_queue"), "base", "place", "last_before"), "bases")
    placed = tokens.join(bases, (F.col("part") == F.col("of_part")) & F.col("queue").eqNullSafe(F.col("of_queue"))).select(
        "doc_id", "queue", (F.col("start") + F.col("base")).alias("start"), "n", "place", "last_before", "ids")
    return placed.mapInArrow(_pieces(streams, sequence), "doc_id long, start long, length long, ids_crc32 long, "
                             "doc_tokens long, sequence_id long, offset long, source string")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
