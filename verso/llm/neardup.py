"""Near-duplicate documents: MinHash signatures joined by a multi-index on their parts.

A document is the set of its word shingles; its signature has 80 values of 16 bits, and two
signatures differ in about as large a share of values as the sets do. Links of similarity
0.8 differ in 16 values on average and in more than 31 about once in 20,000 times. Cut into
16 parts, two signatures that differ in at most 31 values have a part with at most one
difference. So each part is indexed five times, each time without one of its five values, and
every such pair meets under some key.

All that follows keeps groups of copies from growing into all their pairs:

1. Texts with equal sets become one.
2. Under each key all meet one hub, the text with most company. Pairs whose signatures are
   near enough are confirmed on the full sets, and links join texts into components. The
   original of a group of copies is its hub, so this settles most groups with a link a text.
3. Where a hub's keys hold different components, the texts outside its main one are compared
   with all texts of the hub, on their full sets and in blocks of bounded size. A block counts
   what its sets have in common by matrix products and passes on only how its texts hang
   together, so texts that are nearly similar enough cost no rows. This step loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from verso.llm.bitmap import bitmap, contains
from verso.llm.components import components
from verso.llm.tables import keep, table
from verso.llm.textbytes import LOWER, NOT_SPACE, Spans, grams, mix, slices, text_bytes, words

SHINGLE = 5
PERCENT = 80  # least similarity of a link
PARTS, PART = 16, 5
VALUES = PARTS * PART
DISTANCE = 2 * PARTS - 1  # the most for which a part with one difference at most is certain
BLOCK = 300_000  # shingles on each side of a comparison, but for a single longer text
BLOCK_TEXTS = 3000  # texts on each side, as a comparison holds a number for each pair
COLUMNS = 4096
SPARSE = 100  # a matrix column costs about as much as this share of its pairs

_FACTORS = np.random.default_rng(11).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of all different shingles, in order; fewer than ``n`` words are one shingle."""
    data, offsets = text_bytes(texts)
    start, end, text = words(data, offsets, NOT_SPACE)
    h = Spans(LOWER[data]).hash(start, end)
    counts = np.bincount(text, minlength=len(texts))
    found = []
    for size in range(1, n + 1):
        rows = slice(None) if size == n else counts[text] == size
        g, at = grams(h[rows], text[rows], size)
        found.append((text[rows][at], g))
    text, h = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1])
    return text[new], h[new]


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, h = shingle_sets(batch.column("text"), n)
            counts = np.bincount(text, minlength=batch.num_rows)
            full = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[full]
            digest = np.zeros((2, batch.num_rows), dtype=np.uint64)
            values = np.zeros((batch.num_rows, VALUES), dtype=np.uint16)
            if len(full):
                digest[0, full] = np.add.reduceat(h, first)
                digest[1, full] = np.add.reduceat(mix(h), first)
                for k, factor in enumerate(_FACTORS):
                    values[full, k] = mix(np.minimum.reduceat(h * factor, first)) >> np.uint64(48)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("id"), pa.array(counts), *(pa.array(d.view(np.int64), mask=counts == 0) for d in digest),
                 pa.array([v.tobytes() for v in values], pa.binary())],
                names=["doc_id", "id", "n", "d0", "d1", "signature"])

    return run


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, VALUES)


def part_keys(values: np.ndarray) -> np.ndarray:
    """Keys of each signature, by part and by the value left out."""
    v = values.astype(np.uint64).reshape(-1, PARTS, PART)
    out = np.empty(v.shape, dtype=np.uint64)
    for without in range(PART):
        key = np.full(v.shape[:2], without, dtype=np.uint64) + np.arange(PARTS, dtype=np.uint64) * np.uint64(PART)
        for i in range(PART):
            if i != without:
                key = mix(key * np.uint64(1 << 16) + v[:, :, i])
        out[:, :, without] = key
    return out.view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key = part_keys(_values(batch.column("signature")))
        yield pa.RecordBatch.from_arrays([pa.array(key.ravel()), batch.column("id").take(pa.array(np.repeat(np.arange(len(key)), VALUES)))],
                                         names=["key", "id"])


@F.arrow_udf(IntegerType())
def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array((_values(a) != _values(b)).sum(1).astype(np.int32))


@F.arrow_udf(IntegerType())
def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Values in both of two sorted sets."""
    sets = lambda column: (np.frombuffer(x, dtype=np.uint64) for x in column.to_pylist())
    both = []
    for x, y in zip(sets(a), sets(b), strict=True):
        at = np.searchsorted(x, y)
        both.append(int((x[np.minimum(at, len(x) - 1)] == y).sum()))
    return pa.array(both, pa.int32())


def _full_sets(n: int, wanted):
    """The sets of the wanted texts, once in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, dtype=np.int64)
        for batch in slices(batches, "text"):
            ids = batch.column("id").to_numpy()
            rows = np.flatnonzero(contains(wanted.value, ids) & ~np.isin(ids, done))
            rows = rows[np.unique(ids[rows], return_index=True)[1]]
            done = np.concatenate([done, ids[rows]])
            text, h = shingle_sets(batch.column("text").take(pa.array(rows)), n)
            parts = np.split(h, np.cumsum(np.bincount(text, minlength=len(rows)))[:-1]) if len(rows) else []
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array([p.tobytes() for p in parts], pa.binary())], names=["id", "set"])

    return run


def _sides(data: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tuple(data.filter(pa.compute.equal(data["side"], s)) for s in (0, 1))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each sorted set on the left has in common with each on the right.

    Values in few sets are counted pair by pair, the others as products of 0/1 matrices.
    """
    shape = len(left), len(right)
    values = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        row, value = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
        at = np.searchsorted(values, value)
        found = at < len(values)
        found[found] = values[at[found]] == value[found]
        order = np.argsort(at[found], kind="stable")
        row, at = row[found][order], at[found][order]
        sides.append((row, at, np.bincount(at, minlength=len(values))))
    (a, a_at, a_n), (b, b_at, b_n) = sides
    dense = a_n * b_n > shape[0] * shape[1] // SPARSE

    few = ~dense[a_at]
    times = b_n[a_at[few]]
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat((np.cumsum(b_n) - b_n)[a_at[few]], times)
    counts = np.bincount(np.repeat(a[few], times) * shape[1] + b[place], minlength=shape[0] * shape[1]).reshape(shape)

    column = np.cumsum(dense) - 1
    for start in range(0, int(dense.sum()), COLUMNS):
        ones = []
        for (row, at, _), height in zip(sides, shape, strict=True):
            here = dense[at] & (column[at] >= start) & (column[at] < start + COLUMNS)
            matrix = np.zeros((height, COLUMNS), dtype=np.float32)
            matrix[row[here], column[at[here]] - start] = 1
            ones.append(matrix)
        counts += (ones[0] @ ones[1].T).astype(np.int64)
    return counts


def _links(percent: int):
    """Links between the two sides of a block, each text with the least id that it reaches there."""

    def run(data: pa.Table) -> pa.Table:
        left, right = _sides(data)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sets = [[np.frombuffer(x, dtype=np.uint64) for x in t["set"].to_pylist()] for t in (left, right)]
        common = shared_counts(*sets)
        size = np.add.outer(*([len(x) for x in s] for s in sets))
        linked = 100 * common >= percent * (size - common)
        ids, others = (t["id"].to_numpy() for t in (left, right))
        a, b, most = ids.copy(), others.copy(), np.iinfo(np.int64).max
        while True:
            to_a = np.minimum(a, np.where(linked, b, most).min(1))
            to_b = np.minimum(b, np.where(linked, to_a[:, None], most).min(0))
            if (to_a == a).all() and (to_b == b).all():
                break
            a, b = to_a, to_b
        one, other = np.concatenate([ids, others]), np.concatenate([a, b])
        new = one != other
        return pa.table({"a": pa.array(other[new]), "b": pa.array(one[new])})

    return run


def _blocked(rows: DataFrame) -> DataFrame:
    """Rows (hub, id, component, n, set) dealt into blocks: texts outside the hub's main component against all."""
    parts = rows.groupBy("hub", "component").agg(F.sum("n").alias("w"), F.count("*").alias("texts"))
    blocks = lambda w, texts: F.greatest(F.ceil(w / BLOCK), F.ceil(texts / BLOCK_TEXTS))
    w, texts = F.col("w"), F.col("texts")
    main = parts.groupBy("hub").agg(F.max(F.struct("w", "component", "texts")).alias("m"), F.sum("w").alias("w"), F.sum("texts").alias("texts")).select(
        F.col("hub").alias("of"), F.col("m.component").alias("main"),
        blocks(w - F.col("m.w"), texts - F.col("m.texts")).alias("outer"), blocks(w, texts).alias("all")).where("outer > 0")
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    outer = F.transform(upto("all"), lambda j: F.struct(place("outer").alias("i"), j.alias("j"), F.lit(0).alias("side")))
    every = F.transform(upto("outer"), lambda i: F.struct(i.alias("i"), place("all").alias("j"), F.lit(1).alias("side")))
    sides = F.when(F.col("component") == F.col("main"), every).otherwise(F.concat(outer, every))
    return rows.join(main, F.col("hub") == F.col("of")).select("hub", "id", "set", F.explode(sides).alias("s")).select("hub", "id", "set", "s.*")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of each row of ``docs`` (doc_id, text) under links of ``percent`` similarity.

    Words are runs between ASCII white space, A-Z in lower case; similarity is the Jaccard index of
    the sets of ``shingle`` consecutive words. Signatures are made for 80 percent and more.
    ``component_id`` is the smallest id that links reach, ``kept`` marks the row with that
    id. A text without words is in no group. A null id joins a group but never names it;
    rows without any id to name their group have a null ``component_id`` and are kept. Rows
    with the same id share one result if their texts are alike. Other columns are ignored.
    """
    if percent < PERCENT:
        raise ValueError(f"signatures find links of {PERCENT} percent and more")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("id"), "text")
    rows = keep(texts.mapInArrow(_signatures(shingle), "doc_id long, id long, n long, d0 long, d1 long, signature binary"), "signatures")
    sets = keep(rows.where("n > 0").groupBy("d0", "d1").agg(
        F.min("doc_id").alias("least"), F.min("id").alias("id"), F.max("n").alias("n"), F.first("signature").alias("signature")), "sets")
    signatures = sets.select("id", "signature")

    # Under each key with company: who is there, how many, and the one with most company.
    keyed = signatures.mapInArrow(_keys, "key long, id long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select(F.col("key").alias("of"), "size")
    shared = keep(keyed.join(sizes, F.col("key") == F.col("of")).select("key", "id", "size"), "keys")
    company = shared.groupBy("id").agg(F.sum("size").alias("company")).select(F.col("id").alias("of"), "company")
    hubs = keep(shared.join(company, F.col("id") == F.col("of")).groupBy("key").agg(F.max(F.struct("company", "id")).alias("m")).select(F.col("key").alias("of"), F.col("m.id").alias("hub")), "hubs")
    stars = shared.join(hubs, F.col("key") == F.col("of")).select("id", "hub").where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    side = lambda df, name, value: df.select(F.col("id").alias(f"{name}_id"), *(F.col(v).alias(f"{name}_{v}") for v in value))

    def near(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side(signatures, "a", ["signature"]), F.col("a") == F.col("a_id")).join(side(signatures, "b", ["signature"]), F.col("b") == F.col("b_id"))
        return both.where(_distance("a_signature", "b_signature") <= DISTANCE).select("a", "b")

    def full_sets(wanted: DataFrame) -> DataFrame:
        found = texts.select("id", "text").mapInArrow(_full_sets(shingle, spark.sparkContext.broadcast(bitmap(wanted, "id"))), "id long, set binary")
        return keep(found.groupBy("id").agg(F.first("set").alias("set")), "full-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        full = full_sets(wanted)
        both = pairs.join(side(full, "a", ["set"]), F.col("a") == F.col("a_id")).join(side(full, "b", ["set"]), F.col("b") == F.col("b_id"))
        common, size = F.col("common"), (F.octet_length("a_set") + F.octet_length("b_set")) / 8
        return keep(both.select("a", "b", size.cast("long").alias("size"), _common("a_set", "b_set").cast("long").alias("common"))
                    .where(100 * common >= percent * (F.col("size") - common)).select("a", "b"), "links")

    def with_component(rows: DataFrame) -> DataFrame:
        known = found.select(F.col("id").alias("of"), "component")
        return rows.join(known, F.col("id") == F.col("of"), "left").select(*rows.columns, F.coalesce("component", "id").alias("component"))

    links = confirmed(keep(near(stars), "pairs"))
    found = components(links)

    # A key with two texts needs no more: one of them was the hub.
    left = with_component(shared.where("size > 2").select("key", "id"))
    mixed = left.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    around = left.join(mixed.join(hubs, F.col("key") == F.col("of")).drop("of"), "key").select("hub", "id", "component").distinct()
    around = keep(around.join(sets.select(F.col("id").alias("of"), "n"), F.col("id") == F.col("of")).drop("of"), "around")
    if not around.isEmpty():
        full = full_sets(around.select("id").distinct())
        with_set = around.join(full.select(F.col("id").alias("of"), "set"), F.col("id") == F.col("of")).drop("of")
        more = _blocked(with_set).groupBy("hub", "i", "j").applyInArrow(_links(percent), "a long, b long").distinct()
        found = components(links.union(keep(more, "links")))

    groups = sets.join(found.select(F.col("id").alias("of"), "component"), F.col("id") == F.col("of"), "left").select("d0", "d1", "least", F.coalesce("component", "id").alias("component"))
    named = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = groups.join(named, "component").select(F.col("d0").alias("s0"), F.col("d1").alias("s1"), "component_id")
    grouped = rows.select("doc_id", "n", "d0", "d1").join(of_set, (F.col("d0") == F.col("s0")) & (F.col("d1") == F.col("s1")), "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=4)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they are.

    A row without an id stays, as nothing can name it.
    """
    gone = near_duplicates(docs).where("NOT kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
