"""Deal documents to shards on a consistent-hash ring with bounded loads.

Each shard owns many points of a ring, its virtual nodes, and a document belongs to the next
point clockwise. No shard takes more than its even share of the rows: what overflows a full
shard goes on clockwise to the next one with room. So shards are balanced to the row, and a
changed number of shards moves few documents beyond those that must move.

All documents of one arc of the ring meet the shards in the same order. It is therefore
enough to know how many documents each arc has to say which run of them goes where; the runs
are worked out from these counts, and every document finds its run by its place on the ring.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.tables import table
from verso.operators.rank import global_positions

SHARDS = 8
POINTS = 128  # virtual nodes of each shard
RING = 1 << 48


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(place, shard) of all virtual nodes, clockwise."""
    place = lambda s, i: int.from_bytes(hashlib.blake2b(f"{s}/{i}".encode(), digest_size=6).digest(), "big")
    return sorted({place(s, i): s for s in range(shards) for i in range(points)}.items())


def runs(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int]]:
    """(rows, shard, first slot) of consecutive runs of rows along the ring.

    ``counts`` are the rows of each arc, ``owners`` the shards met clockwise from it on. All
    rows first ask the owner of their arc, those turned away ask the next shard, and so on.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    order = []  # the shards that each arc's rows ask in turn
    for i in range(len(counts)):
        order.append(list(dict.fromkeys(owners[i % len(owners):] + owners[: i % len(owners)])))
    left, got = list(counts), [[] for _ in counts]
    for turn in range(shards):
        for i, n in enumerate(left):
            if n and turn < len(order[i]):
                shard = order[i][turn]
                taken = min(n, room[shard])
                if taken:
                    got[i].append((taken, shard))
                    room[shard] -= taken
                    left[i] -= taken
    out, used = [], [0] * shards
    for n, shard in (x for arc in got for x in arc):
        out.append((n, shard, used[shard]))
        used[shard] += n
    return out


def shard(docs: DataFrame, shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """Shard and slot of each row of ``docs`` (doc_id, text): row counts differ by one at most.

    Each row is dealt, also with a null or repeated id; rows alike in id and text lie side by
    side. A null text counts as empty. Slots count from 0 in each shard. ``home_shard`` is
    the one that a row had gone to if no shard were ever full. Other columns are ignored.
    """
    nodes = ring(shards, points)
    owners = [s for _, s in nodes]
    text = F.coalesce("text", F.lit(""))
    place = F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(RING)).cast("double")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    arcs = Bucketizer(splits=[0.0, *(float(p) for p, _ in nodes if p), float(RING)], inputCol="place", outputCol="arc")
    placed = global_positions(arcs.transform(rows.withColumn("place", place)), [F.col("place"), F.col("doc_id"), F.col("size"), F.col("text_crc32")], "position")
    counts = [0] * (len(nodes) + 1)
    for arc, n in placed.groupBy("arc").count().collect():  # an arc for each virtual node
        counts[int(arc)] = n
    dealt = runs(counts, owners, shards) or [(1, 0, 0)]
    ends = [0]
    for n, _, _ in dealt:
        ends.append(ends[-1] + n)
    run = Bucketizer(splits=[*map(float, ends), float("inf")], inputCol="from_0", outputCol="run")
    found = run.transform(placed.withColumn("from_0", (F.col("position") - 1).cast("double")))
    of = lambda values, key, kind: F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col(key).cast("int") + 1)
    first = of([slot - start for (_, _, slot), start in zip(dealt, ends, strict=False)], "run", "long")
    return found.select("doc_id", "size", "text_crc32", of([s for _, s, _ in dealt], "run", "int").alias("shard"),
                        (first + F.col("position") - 1).alias("slot"), of([*owners, owners[0]], "arc", "int").alias("home_shard"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards whose row counts differ by one at most."""
    return shard(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard")
