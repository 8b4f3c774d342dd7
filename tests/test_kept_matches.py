"""Later pages from kept matches, term lookups in the stored index, and what users search for."""

from pyspark.sql import functions as F

from verso.operators import search as sr
from verso.plans import lyrics


def rounded(df):
    return df.withColumn("score", F.col("score").cast("decimal(20,6)"))


def test_next_pages_continue_the_ranking_after_the_index_is_replaced(spark, sf001):
    full = lyrics.search_full_ranking(spark, sf001)
    reqs = sr.answerable(sr.normalize_requests(lyrics.requests(spark, sf001)))
    later = F.col("page_offset").cast("bigint") + 20
    want = full.join(reqs, "query_id").where((F.col("rank") >= later) & (F.col("rank") < later + 20)).select("query_id", "rank", "song_id", "score")
    want = rounded(want).collect()
    version = lyrics.answer_and_keep(spark, sf001)
    artist, song, token = lyrics.search_tables(spark, sf001)
    try:
        lyrics.refresh_index(spark, artist, song, token.where("song_id % 2 = 0"), lyrics.index_store(spark, sf001))
        got = lyrics.next_pages(spark, version)
        assert got.where("song_name IS NULL").join(song.where("song_name IS NOT NULL"), "song_id", "left_semi").isEmpty()
        assert sorted(rounded(got.select("query_id", "rank", "song_id", "score")).collect()) == sorted(want) and want
    finally:
        lyrics.refresh_index(spark, artist, song, token, lyrics.index_store(spark, sf001))


def scanned_rows(spark, df):
    """Rows that the file scan passed on after skipping folders and row groups."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df.select("song_id")
        plan.collect()
        leaves = plan._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lookup_of_literal_terms_skips_other_parts(spark, sf001):
    index = lyrics.index_postings(spark, sf001)
    terms = ("love", "Love", "love", " love", None, "zzzz")
    got = lyrics.index_term_lookup(spark, sf001, terms)
    want = index.where(F.col("token").isin("love", "Love")).select(*got.columns)
    assert got.exceptAll(want).isEmpty() and got.count() == want.count() > 0
    assert lyrics.index_term_lookup(spark, sf001, ()).count() == 0
    assert 0 < scanned_rows(spark, lyrics.postings_of(spark, sf001, ["love"])) < index.count() / 4
    inside = "lovd"  # lies between stored tokens, so only a Bloom filter can tell that it is missing
    assert scanned_rows(spark, lyrics.postings_of(spark, sf001, [inside])) == 0


def test_term_demand(spark):
    index = spark.createDataFrame([("rain", 1, 1.0), ("rain", 2, None), ("sun", 2, 1.0), ("moon", 3, 1.0)], "token string, song_id long, tfidf double")
    requests = [(1, "rain rain, RAIN!", "and", 1), (2, "rain sun", "and", None), (3, "rain moon", "and", 1), (4, "rain fog", "or", 999), (5, "fog", " or", 1), (6, "fog rain", None, 1),
                (7, "rain", "or", 0), (8, None, "or", 1), (9, "...", "and", 1), (1, "rain rain, RAIN!", "and", 1)]
    norm = sr.normalize_requests(spark.createDataFrame(requests, "query_id long, query string, mode string, offset int"))
    got = {r.term: (r.n_requests, r.n_songs, r.n_no_hits) for r in sr.term_demand(index, norm).collect()}
    assert got == {"rain": (5, 2, 2), "sun": (1, 1, 0), "moon": (1, 1, 1), "fog": (3, 0, 2)}
