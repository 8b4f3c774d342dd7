"""Operators checked against brute-force versions on small rows built here."""

import random

from pyspark.sql import functions as F

from verso.operators import comments as cm
from verso.operators import rank
from verso.operators import sketches as sk
from verso.operators import validate as va


def test_page_within_groups_matches_brute_force(spark):
    rnd = random.Random(7)
    # One group holds most rows (a hot group); scores tie often.
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 5), i, float(rnd.randint(0, 30))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, d long, s double").withColumn("lo", F.lit(0))
    for lo in (1, 21, 400):
        page = rank.page_within_groups(
            df.withColumn("lo", F.lit(lo)), ["g"], [F.col("s").desc(), F.col("d").asc()],
            F.col("lo"), F.col("lo") + 19, tie_free="d", buckets=8,
        ).collect()
        got = {(r.g, r.rank): r.d for r in page}
        want = {}
        for g in {r[0] for r in rows}:
            ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
            for k, r in enumerate(ordered[lo - 1:lo + 19], start=lo):
                want[(g, k)] = r[1]
        assert got == want


def test_global_positions_and_ranks(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 3), i, rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, d long, s long").repartition(7)
    pos = rank.global_positions(df, [F.col("s").desc(), F.col("d").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert [r.d for r in sorted(pos, key=lambda r: r.pos)] == [r[1] for r in want]
    assert sorted(r.pos for r in pos) == list(range(1, 501))
    rk = rank.ranks_within_groups(df, ["g"], [F.col("s").desc(), F.col("d").asc()]).collect()
    for g in range(4):
        ordered = [r[1] for r in sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))]
        assert [r.d for r in sorted((r for r in rk if r.g == g), key=lambda r: r.rank)] == ordered


def test_key_report(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "f")], "k long, v string"
    )
    got = {r.k: (r.n_rows, r.n_distinct, r.kind) for r in va.key_report(df, ["k"]).collect()}
    assert got == {1: (2, 1, "duplicate"), 2: (2, 2, "conflict"), None: (2, 2, "null_key")}


def test_latest_and_first_versions(spark):
    cols = "id string, retrieved_on long, score int, body string"
    df = spark.createDataFrame([
        ("a", 1, 5, "x"), ("a", 3, 1, "y"), ("a", 3, 2, "z"),  # latest crawl, higher score wins
        ("b", 2, 1, None), ("b", 2, 1, "q"),                   # tie: body before null
        ("c", 9, 0, "only"),
    ], cols)
    latest = {r.id: r.body for r in cm.latest_versions(df).collect()}
    assert latest == {"a": "z", "b": "q", "c": "only"}
    first = {r.id: r.body for r in cm.first_versions(df).collect()}
    assert first == {"a": "x", "b": "q", "c": "only"}


def test_thread_depth_with_missing_parents_and_cycles(spark):
    # Made-up reply tree: a chain, a reply to a missing comment and a two-comment cycle.
    rows = [("t", "t3_s", "t3_s")] + [(f"c{i}", "t3_s", "t1_t" if i == 0 else f"t1_c{i-1}") for i in range(40)]
    rows += [("m", "t3_s", "t1_gone"), ("m2", "t3_s", "t1_m"), ("x", "t3_s", "t1_y"), ("y", "t3_s", "t1_x"),
             ("z", "t3_s", "t1_x")]
    df = spark.createDataFrame(rows, "id string, link_id string, parent_id string")
    got = {r.id: (r.depth, r.root_id, r.complete) for r in cm.thread_depth(df).collect()}
    assert got["t"] == (1, "t", True)
    assert got["c39"] == (41, "t", True)
    for k in ("m", "m2", "x", "y", "z"):
        assert got[k] == (None, None, False)


def test_duplicate_profile_deleted_later(spark):
    df = spark.createDataFrame(
        [("a", 1, "hi"), ("a", 2, "[deleted]"), ("b", 1, "[removed]"), ("b", 2, "back"), ("c", 1, "x"), ("c", 1, "x")],
        "id string, retrieved_on long, body string",
    )
    got = {r.id: (r.n_rows, r.n_versions, r.deleted_later) for r in cm.duplicate_id_profile(df).collect()}
    assert got == {"a": (2, 2, True), "b": (2, 2, False), "c": (2, 1, False)}


def test_approx_distinct_within_five_percent(spark, sf001):
    st = spark.read.parquet(f"{sf001}/song_token.parquet")
    est = sk.approx_distinct(st, "token", "song_id", "e")
    exact = st.groupBy("token").agg(F.count_distinct("song_id").alias("x"))
    bad = est.join(exact, "token").where(F.abs(F.col("e") - F.col("x")) > 0.05 * F.col("x"))
    assert bad.isEmpty()
    # Large groups: the sketch stays within 5%.
    big = spark.range(200000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919).alias("v"))
    for r in sk.approx_distinct(big, "g", "v", "e").collect():
        assert abs(r.e - 200000 / 3) <= 0.05 * 200000 / 3


def test_gram_counts_match_brute_force(spark):
    from verso.operators import grams as gr
    from tests.test_text import brute_clean

    # Made-up comments with repeated grams inside one comment and across comments.
    bodies = ["a b a b a b.", "a b c, a b", "c a b", "", None, "x y z x y z"]
    df = spark.createDataFrame([(f"c{i}", b) for i, b in enumerate(bodies)], "id string, body string")
    got = {(r.n, r.gram): (r.occurrences, r.n_comments) for r in gr.gram_counts(df).collect()}
    want = {}
    for b in bodies:
        _, uni, bi, tri = brute_clean(b)
        for n, s in ((1, uni), (2, bi), (3, tri)):
            items = s.split() if s else []
            for item in items:
                occ, docs = want.get((n, item), (0, 0))
                want[(n, item)] = (occ + 1, docs)
            for item in set(items):
                occ, docs = want[(n, item)]
                want[(n, item)] = (occ, docs + 1)
    assert got == want
