"""Comment jobs without reference SQL, checked against brute-force versions."""

from pyspark.sql import functions as F

from tests.test_text import brute_clean
from verso.operators import grams as gr
from verso.operators import sketches as sk
from verso.plans import comments


def test_ngram_arrays_split_the_cleaned_strings(spark, sf001):
    arrays = {(r.id, r.retrieved_on): r.grams for r in comments.comments_ngram_arrays(spark, sf001).collect()}
    for r in comments.comments_sanitize(spark, sf001).collect():
        g = arrays[(r.id, r.retrieved_on)]
        if r.unigrams is None:
            assert g is None
            continue
        assert g == [s.split(" ") if s else [] for s in (r.unigrams, r.bigrams, r.trigrams)]


def test_top_bigrams_per_group(spark):
    # Made-up comments in two groups; ties broken by gram order.
    rows = [("g1", "a b. a b c d"), ("g1", "c d a b"), ("g2", "x y"), ("g2", "y x"), ("g3", "solo")]
    df = spark.createDataFrame(rows, "subreddit string, body string")
    got = {(r.subreddit, r.rank): (r.gram, r.occurrences) for r in gr.top_grams_per_group(df, "subreddit", k=2).collect()}
    want = {}
    for g in ("g1", "g2", "g3"):
        counts = {}
        for sub, body in rows:
            if sub == g:
                for b in filter(None, brute_clean(body)[2].split(" ")):
                    counts[b] = counts.get(b, 0) + 1
        for k, (gram, c) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2], start=1):
            want[(g, k)] = (gram, c)
    assert got == want


def test_approx_authors_zero_when_none(spark):
    df = spark.createDataFrame(
        [("s1", "a"), ("s1", "b"), ("s1", "a"), ("s2", None), ("s2", "[deleted]")], "subreddit string, author string"
    )
    a = F.when(F.col("author").isNotNull() & (F.col("author") != "[deleted]"), F.col("author"))
    got = {r.subreddit: r.e for r in sk.approx_distinct(df.select("subreddit", a.alias("x")), "subreddit", "x", "e").collect()}
    assert got == {"s1": 2.0, "s2": 0.0}


def test_thread_depth_matches_walk_up(spark, sf001):
    corpus = comments.corpus(spark, sf001).select("id", "parent_id").collect()
    parent = {r.id: r.parent_id for r in corpus}

    def walk(i):
        seen, d = set(), 1
        while True:
            p = parent[i]
            if p.startswith("t3_"):
                return d, i
            if not p.startswith("t1_") or p[3:] not in parent or i in seen:
                return None, None
            seen.add(i)
            i, d = p[3:], d + 1

    got = {r.id: (r.depth, r.root_id, r.complete) for r in comments.comment_thread_depth(spark, sf001).collect()}
    for i in parent:
        depth, root = walk(i)
        assert got[i] == (depth, root, depth is not None), i


def test_bigram_heavy_hitters_equal_exact_threshold(spark, sf001):
    exact = {r.gram: r.occurrences for r in comments.comment_gram_counts(spark, sf001).where("n = 2").collect()}
    total = sum(exact.values())
    want = {g: float(c) for g, c in exact.items() if c >= comments.HEAVY_SHARE * total}
    got = {r.gram: r.est_count for r in comments.approx_bigram_heavy_hitters(spark, sf001).collect()}
    assert want and got == want


def test_subreddit_author_estimates_within_five_percent(spark, sf001):
    c = comments.comments(spark, sf001)
    a = F.when(F.col("author").isNotNull() & (F.col("author") != "[deleted]"), F.col("author"))
    exact = {r.subreddit: r.x for r in c.groupBy("subreddit").agg(F.count_distinct(a).alias("x")).collect()}
    got = {r.subreddit: r.est_authors for r in comments.approx_subreddit_distinct_authors(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)
