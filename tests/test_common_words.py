"""Many requests for common words: their matches are added up where they are made, and kept once."""

import pytest
from pyspark.sql import functions as F

from verso.operators import search as sr
from verso.plans import comments, lyrics
from verso.session import work_path
from verso.sources import store


def moved_rows(spark, df):
    """Rows that the shuffles of a query wrote."""
    def count(node):
        own = node.metrics().apply("shuffleRecordsWritten").value() if node.metrics().contains("shuffleRecordsWritten") else 0
        return own + sum(count(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("search", [sr.search, sr.compat_search])
def test_matches_of_common_words_are_not_moved(spark, search):
    songs = spark.range(3000).select(F.col("id").alias("song_id"), F.concat(F.lit("s"), "id").alias("song_name"), F.lit("a").alias("artist_name"))
    index = songs.select("*", F.explode(F.array(F.lit("the"), F.lit("and"))).alias("token"), (F.col("song_id") % 7).cast("double").alias("tfidf"))
    requests = spark.range(40).select(F.col("id").alias("query_id"), F.concat(F.lit("the and w"), "id").alias("query"), F.lit("or").alias("mode"), F.lit(1).alias("offset"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        page = search(index, requests)
        total = 3000 if search is sr.search else 6000
        assert page.groupBy("query_id", "total").count().where(f"total = {total} AND count = 20").count() == 40
        assert moved_rows(spark, page) < 30_000  # of 240,000 matches
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_kept_matches_hold_each_posting_once(spark, sf001):
    kept = spark.read.parquet(lyrics.answer_and_keep(spark, sf001) + "/matches")
    assert kept.count() == kept.select("song_id", "token").distinct().count() > 0


def test_hits_of_a_phrase_are_kept_once(spark, tmp_path):
    write = lambda df, name: df.write.parquet(f"{tmp_path}/{name}.parquet")
    write(spark.range(30).select(F.concat(F.lit("c"), "id").alias("id"), F.lit("the sun").alias("body"), F.lit(1).cast("long").alias("retrieved_on")), "comments")
    write(spark.range(50).select(F.col("id").alias("query_id"), F.lit("The sun!").alias("query"), F.lit("or").alias("mode"), F.lit(1).alias("offset")), "search_requests")
    found = comments.comment_phrase_search(spark, str(tmp_path))
    assert found.groupBy("query_id").count().where("count = 20").count() == 50
    assert store.read_current(spark, work_path(spark, "comments", str(tmp_path), "phrases"), "hits").count() == 30
