"""Frequent tokens and deep pages: right results, and no task with most of the rows."""

from pyspark.sql import functions as F

from verso.operators import index as ix
from verso.operators import search as sr
from verso.operators.join import join_spread


def test_a_frequent_key_is_spread_over_the_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 4 > 0, "the").otherwise(F.concat(F.lit("w"), F.col("id") % 50)).alias("token"), F.col("id").alias("doc"))
    rows = rows.union(spark.createDataFrame([(None, 1), ("unknown", 2)], "token string, doc long"))
    lookup = rows.where("token <> 'unknown'").groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("last"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = join_spread(rows, lookup, ["token"], "n", ["doc"], frequent=3)
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        want = rows.join(lookup, "token").select(*got.columns)
        assert got.exceptAll(want).isEmpty() and got.count() == want.count() == 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(sizes) < 20_000 / 3  # "the" alone has three quarters of the rows


def test_index_with_a_token_in_most_songs(spark):
    postings = spark.range(400).select(F.col("id").alias("song_id"), F.explode(F.array(F.lit("the"), F.concat(F.lit("w"), F.col("id") % 7))).alias("token"), F.lit(2).alias("count"))
    song = spark.range(400).select(F.col("id").alias("song_id"), F.lit(1).cast("long").alias("artist_id"), F.lit("a").alias("song_name"), F.lit("/").alias("page_link"))
    index = ix.build_index(postings, song, spark.createDataFrame([(1, "x")], "artist_id long, artist_name string"))
    facts = index.groupBy("token").agg(F.count(F.lit(1)).alias("rows"), F.max("doc_freq").alias("df"), F.max("tfidf").alias("t")).collect()
    assert len(facts) == 8 and all(r.rows == r.df for r in facts)
    assert [r.t for r in facts if r.token == "the"] == [0.0]


def test_deep_pages(spark, monkeypatch):
    monkeypatch.setattr(sr, "DEEP_OFFSET", 30)
    index = spark.range(5000).select(F.lit("the").alias("token"), F.col("id").alias("song_id"), (F.col("id") % 9).cast("double").alias("tfidf"))
    offsets = {1: 1, 2: 30, 3: 31, 4: 4321, 5: 4990, 6: 5001, 7: 2**31 - 1}
    requests = spark.createDataFrame([(q, "the", "or", o) for q, o in offsets.items()], "query_id long, query string, mode string, offset int")
    got = {}
    for r in sr.search(index, requests).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.song_id, r.total)
    order = sorted(range(5000), key=lambda i: (-(i % 9), i))
    want = {q: {k: (order[k - 1], 5000) for k in range(o, min(o + 20, 5001))} for q, o in offsets.items() if o <= 5000}
    assert got == want
