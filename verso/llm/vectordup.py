"""Near-duplicate vectors: a subspace pigeonhole join.

Vectors of one label are scaled to length one and rotated to the principal axes of a sample. The
axes are dealt into a few subspaces. A pair is linked if its squared distance is small enough,
and the distance is the sum of those in the subspaces. So if each subspace gets a part of the
allowed distance, in proportion to its variance, a linked pair keeps within it in one of them.

Each subspace is cut into slabs along its strongest axis, as wide as the distance allowed there,
and vectors meet those of their own slab and of the next. What keeps within the allowed
distance is compared on the full vectors. A pair counts in the first subspace that finds it, so
no pair is ever written: a task passes on how many links each vector has and how its vectors
hang together. Slabs with many vectors are compared in blocks of bounded size. The sample
only decides how much there is to compare, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.llm.components import components
from verso.llm.tables import keep, table

COSINE = 0.93
SUBSPACES = 4
SAMPLE = 5000
BLOCK = 2000  # vectors on each side of a comparison
GRAIN = 2.0**20  # coordinates are rounded, so that their squares add up exactly in any order


class Subspaces:
    """Rotation, subspaces and allowed distances for vectors of one length."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float):
        if len(sample) > 1:
            variance, axes = np.linalg.eigh(np.cov(sample, rowvar=False).reshape(size, size))
        else:
            variance, axes = np.ones(size), np.eye(size)
        order = np.argsort(-variance, kind="stable")
        self.axes = axes[:, order]
        n = min(SUBSPACES, size)
        self.parts = [np.arange(i, size, n) for i in range(n)]
        share = np.maximum(variance[order], variance.max() * 1e-3 + 1e-12)
        share = np.array([share[p].sum() for p in self.parts]) / share.sum()
        self.allowed = share * (2 - 2 * cosine) + 1e-5  # with room for the rounding

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return np.round(vectors @ self.axes * GRAIN) / GRAIN


def unit(column: pa.Array) -> np.ndarray:
    x = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1)[:, None]  # squares of very large or small values stay finite
    return x / np.sqrt((x * x).sum(1))[:, None]


def _slabs(spaces):
    """Each vector's slab in every subspace, and the one before, in which it is a guest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column("size"))
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                space = spaces.value[int(size)]
                at = space.rotated(unit(batch.column("vector").take(pa.array(rows))))
                for s, part in enumerate(space.parts):
                    slab = np.floor(at[:, part[0]] / np.sqrt(space.allowed[s])).astype(np.int32)
                    for guest in (False, True):
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("id").take(pa.array(rows)), pa.array(np.full(len(rows), s, dtype=np.int32)), pa.array(slab - np.int32(guest)), pa.array(np.full(len(rows), guest))],
                            names=["id", "subspace", "slab", "guest"])

    return run


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def hang_together(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least of ``n`` places that each reaches by links from ``a`` to ``b``."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            return least


def _compare(spaces, cosine: float):
    """Links between the residents of a block, and from them to others: a number for each vector, and the least one reached."""

    def run(data: pa.Table) -> pa.Table:
        data = data.sort_by("id")
        ids, weight, side = (data[c].to_numpy() for c in ("id", "weight", "side"))
        vectors, s = unit(data["vector"]), data["subspace"][0].as_py()
        space = spaces.value[vectors.shape[1]]
        at = space.rotated(vectors)
        diagonal = data["i"][0].as_py() == data["j"][0].as_py()
        left, links = np.flatnonzero(side == 0), np.zeros(len(ids), dtype=np.int64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for some in np.array_split(left, max(1, len(left) // 500)):
            part = space.parts[s]
            near = _squares(at[some][:, part], at[:, part]) <= space.allowed[s]
            near &= (side > 0) | diagonal & (np.arange(len(ids)) > some[:, None])  # residents of a block meet once
            rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(rows):
                continue
            near = near[np.ix_(rows, columns)]
            x, y = some[rows], columns
            near &= vectors[x] @ vectors[y].T >= cosine
            for earlier in range(s):
                part = space.parts[earlier]
                near &= _squares(at[x][:, part], at[y][:, part]) > space.allowed[earlier]
            a, b = np.nonzero(near)
            links[x] += near @ weight[y]
            links[y] += weight[x] @ near
            ends.append((x[a], y[b]))
        a, b = (np.concatenate(e) for e in zip(*ends, strict=True)) if ends else (np.zeros(0, dtype=np.int64),) * 2
        least = hang_together(a, b, len(ids))
        some = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[some]), "links": pa.array(links[some]), "to": pa.array(ids[least[some]])})

    return run


def blocks(slabs: DataFrame) -> DataFrame:
    """Deal the vectors (id, guest) of each slab into pairs of blocks (i, j).

    Side 0 holds residents, each pair of whom meets in one block; side 1 residents and side 2
    guests to be compared with them only.
    """
    keys = ["size", "label", "subspace", "slab"]
    sizes = slabs.groupBy(*keys).agg(F.count_if(~F.col("guest")).alias("residents"), F.count_if("guest").alias("guests"))
    sizes = sizes.where("residents > 0 AND residents + guests > 1").select(*[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.greatest("residents", "guests") / BLOCK).alias("n"))
    own = F.pmod(F.xxhash64("id"), F.col("n"))
    to = lambda i, j, side: F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"), F.lit(side).alias("side"))
    every = F.sequence(F.lit(0).cast("long"), F.col("n") - 1)
    places = F.when(F.col("guest"), F.transform(every, lambda i: to(i, own, 2))).otherwise(
        F.concat(F.transform(every, lambda j: to(own, j, 0)), F.transform(F.filter(every, lambda i: i < own), lambda i: to(i, own, 1))))
    return slabs.join(sizes, [F.col(k) == F.col(f"_{k}") for k in keys]).select(*keys, "id", F.explode(places).alias("p")).select(*keys, "id", "p.*")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """The near-duplicate group of each row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if they have the same label and length and a cosine of ``cosine`` or
    more. ``n_links`` counts the others linked to a vector, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the row with that id. Null, empty and zero vectors
    and those with a null or non-finite component are linked with nothing, nor are rows
    without a label or an id. Repeated rows count as one vector; different vectors of one id
    are each linked for themselves. Other columns are ignored.
    """
    spark = vectors.sparkSession
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding").alias("vector"))
    rows = rows.withColumn("able", F.coalesce(fine & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False)))
    rows = rows.withColumn("d0", F.xxhash64("label", "vector")).withColumn("d1", F.xxhash64(F.lit(1), "label", "vector"))
    # Equal vectors become one with a weight.
    known = rows.where("able").groupBy("d0", "d1").agg(F.min("vec_id").alias("least"), F.count_distinct("vec_id").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    known = keep(known.select(F.monotonically_increasing_id().alias("id"), F.size("vector").alias("size"), "*"), "vectors")

    sample = known.orderBy(F.xxhash64("d0")).limit(SAMPLE).select("size", "vector").toArrow()
    spaces = {}
    for r in known.select("size").distinct().toLocalIterator():
        same = sample.filter(pa.compute.equal(sample["size"], r["size"]))
        spaces[r["size"]] = Subspaces(unit(same["vector"]) if len(same) else np.zeros((0, r["size"])), r["size"], cosine)
    shared = spark.sparkContext.broadcast(spaces)

    slabs = known.select("id", "size", "vector").mapInArrow(_slabs(shared), "id long, subspace int, slab int, guest boolean")
    placed = blocks(keep(slabs, "slabs").join(known.select(F.col("id").alias("of"), "size", "label"), F.col("id") == F.col("of")).drop("of"))
    full = placed.join(known.select(F.col("id").alias("of"), "weight", "vector"), F.col("id") == F.col("of")).drop("of")
    found = full.groupBy("size", "label", "subspace", "slab", "i", "j").applyInArrow(_compare(shared, cosine), "id long, links long, to long")
    found = keep(found, "links")

    groups = components(found.select(F.col("id").alias("a"), F.col("to").alias("b"))).select(F.col("id").alias("of"), "component")
    counts = found.groupBy("id").agg(F.sum("links").alias("links")).select(F.col("id").alias("linked"), "links")
    named = known.select("id", "d0", "d1", "least", "weight").join(groups, F.col("id") == F.col("of"), "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id")).select(F.col("component").alias("c"), "component_id")
    told = named.join(names, F.col("component") == F.col("c")).join(counts, F.col("id") == F.col("linked"), "left").select(
        F.col("d0").alias("e0"), F.col("d1").alias("e1"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    result = rows.select("vec_id", "able", "d0", "d1").join(told, F.col("able") & (F.col("d0") == F.col("e0")) & (F.col("d1") == F.col("e1")), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return near_vectors(table(spark, data_dir, "embeddings"))
