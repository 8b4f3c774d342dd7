"""Nearest neighbours by cosine, found in a low-dimensional random projection.

Unit vectors are projected to eight dimensions with normal random weights. A squared distance
there is the true one times a chi-square variable, so a vector that lies near rarely looks
far. Each block of vectors is indexed by a kd-tree over its projections. A query takes the
leaves in the order of their projected distance and verifies their vectors on the full
dimensions. It stops when a chi-square test says that a vector nearer than the fifth best so
far would almost surely have shown up before.

Blocks of queries meet blocks of vectors, both of bounded size, and the best of all blocks are
merged.
"""

from __future__ import annotations

from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verso.llm.tables import table

DIMENSIONS = 8  # even, for the closed form of the chi-square distribution
SURE = 0.98  # of the stopping test
LEAF = 64
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def chi_square_limit(sure: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable stays below with probability ``sure``."""
    below = lambda x: 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < sure else (low, middle)
    return high


def kd_tree(points: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(rows of each leaf, lower corners, upper corners): halved at the median of the widest dimension."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        part = points[rows]
        order = np.argpartition(part[:, np.ptp(part, axis=0).argmax()], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves, np.stack([points[r].min(0) for r in leaves]), np.stack([points[r].max(0) for r in leaves])


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, sure: float = SURE):
    """(query, vector, cosine) of about the ``k`` nearest other vectors of each query."""
    unit = lambda x: x / np.sqrt((x * x).sum(1))[:, None]
    vectors, queries = unit(vectors), unit(queries)
    weights = np.random.default_rng(5).standard_normal((vectors.shape[1], DIMENSIONS))
    leaves, low, high = kd_tree(vectors @ weights)
    limit, out = chi_square_limit(sure), []
    for q, query, place in zip(query_ids, queries, queries @ weights, strict=True):
        away = np.maximum(np.maximum(low - place, place - high), 0)
        away = (away * away).sum(1)
        order = np.argsort(away, kind="stable")
        best, scores, at, step = np.zeros(0, dtype=np.int64), np.zeros(0), 0, 2
        while at < len(order):
            if len(best) == k and away[order[at]] > limit * max(0.0, 2 - 2 * scores[-1]):
                break
            rows = np.concatenate([leaves[i] for i in order[at: at + step]])
            rows = rows[ids[rows] != q]
            rows = np.concatenate([best, rows])
            found = (vectors[rows] * query).sum(1)  # row by row, so that equal vectors have equal scores
            top = np.lexsort((ids[rows], -found))[:k]
            best, scores, at, step = rows[top], found[top], at + step, min(step * 2, 16)
        out.append((np.full(len(best), q), ids[best], scores))
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, sure: float = SURE) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (vec_id, embedding) for each of them that ``is_query``.

    Returns (query_id, rank, vec_id, score); of equal scores the smaller vec_id is nearer. A
    query doesn't find its own id. Vectors that are null, empty, zero, or hold a null or non-finite
    component take no part, nor do rows without an id. Repeated rows count once; vectors
    of one id that differ are searched each, and the id's best score counts. Only vectors
    of equal length are compared. Other columns are ignored.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.withColumn("is_query", is_query).where(F.col("vec_id").isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("size"), "is_query").distinct()
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, rounds = max(1, ceil(n / BLOCK_VECTORS)), max(1, ceil(asked / BLOCK_QUERIES))
    each = lambda m: F.explode(F.array(*map(F.lit, range(m)))) if m <= 100 else F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    part = lambda m: F.pmod(F.xxhash64("id"), F.lit(m)).cast("int")
    left = rows.select("id", "vector", "size", part(blocks).alias("block"), each(rounds).alias("round"))
    right = rows.where("is_query").select("id", "vector", "size", each(blocks).alias("block"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(rounds)).cast("int").alias("round"))

    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        names, kinds = ["query_id", "vec_id", "score"], [pa.int64(), pa.int64(), pa.float64()]
        if not len(block) or not len(queries):
            return pa.table([pa.array([], t) for t in kinds], names=names)
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        found = search(block["id"].to_numpy(), matrix(block), queries["id"].to_numpy(), matrix(queries), k, sure)
        return pa.table([pa.array(x, t) for x, t in zip(found, kinds, strict=True)], names=names)

    keys = ["size", "block", "round"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
