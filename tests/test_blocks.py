"""Searches in blocks of documents: the same answers however postings and questions are dealt."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.test_common_words import moved_rows
from verso.operators import blocks
from verso.operators import search as sr

WORDS = {"the": 1, "and": 2, "sun": 3, "rain": 7}


@pytest.fixture(scope="module")
def index(spark):
    rows = [(w, i, None if i % 11 == 0 else float(i * n % 5)) for w, n in WORDS.items() for i in range(300) if i % n == 0]
    return spark.createDataFrame(rows, "token string, song_id long, tfidf double").cache()


@pytest.fixture(scope="module")
def asked(spark):
    queries = ["the", "the and", "and sun rain", "rain fog", "fog", "", "sun the"]
    rows = [(i, q, mode, 1) for i, (q, mode) in enumerate((q, m) for q in queries for m in ("or", "and"))]
    return sr.answerable(sr.normalize_requests(spark.createDataFrame(rows, "query_id long, query string, mode string, offset int")))


def plain_scores(index, asked):
    return sr.score_sums(sr.term_matches(index, sr.request_terms(asked)))


@pytest.mark.parametrize("block", [40, 10_000])
def test_hits_and_totals_of_any_blocks(index, asked, block, monkeypatch):
    monkeypatch.setattr(blocks, "TASK_MATCHES", 20)
    plain = plain_scores(index, asked)
    columns = ["query_id", "song_id", "score", "n_matched"]
    got = sr.asked_of(blocks.hits, index, asked, block=block)[0].withColumnRenamed("doc", "song_id")
    assert sorted(got.select(columns).collect()) == sorted(sr.hits(plain).select(columns).collect())
    totals = sr.asked_of(blocks.totals, index, asked, block=block)[0].groupBy("query_id").agg(F.sum("any"), F.sum("every"))
    want = plain.groupBy("query_id").agg(F.count("song_id"), F.count_if(F.col("n_matched") == F.col("n_terms")))
    assert sorted(totals.collect()) == sorted(want.collect())


@pytest.mark.parametrize("block", [40, 10_000])
def test_every_hit_is_ranked(index, asked, block, monkeypatch):
    monkeypatch.setattr(sr, "RANKED_POSTINGS", block)
    want = sr.full_ranking(sr.hits(plain_scores(index, asked)))
    assert sorted(sr.every_rank(index, asked).collect()) == sorted(want.collect())


def test_ranking_does_not_move_hits(spark):
    index = spark.range(3000).select(F.col("id").alias("song_id"), F.lit("the").alias("token"), F.rand(1).alias("tfidf"))
    requests = spark.range(40).select(F.col("id").alias("query_id"), F.concat(F.lit("the w"), "id").alias("query"), F.lit("or").alias("mode"), F.lit(1).alias("offset"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranking = sr.every_rank(index, sr.normalize_requests(requests))
        assert ranking.count() == 120_000 and moved_rows(spark, ranking) < 30_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_legacy_names_with_nulls_and_control_characters(spark):
    names = [(None, None), (None, "b"), ("", None), ("a", ""), ("a\0", "b"), ("a", "\0b"), ("a\1", "b"), ("a\1\1", "\1\2"), ("é", "東京")]  # made up for the test
    df = spark.createDataFrame(names, "song_name string, artist_name string").withColumn("joined", sr.joined_names("song_name", "artist_name"))
    back = df.orderBy("joined").select("joined", *sr.split_names("joined", "song_name", "artist_name")).collect()
    in_order = df.orderBy(F.asc_nulls_first("song_name"), F.asc_nulls_first("artist_name")).select("song_name", "artist_name").collect()
    assert [(r.song_name, r.artist_name) for r in back] == [tuple(r) for r in in_order] and len({r.joined for r in back}) == len(names)


def test_legacy_search_merges_songs_and_puts_unknown_scores_first(spark):
    rows = [("the", 1, "x", 1.0), ("the", 2, "x", None), ("and", 3, "y", None), ("the", 4, "z", 5.0), ("and", 4, "z", 1.0)]
    index = spark.createDataFrame(rows, "token string, song_id long, song_name string, tfidf double").withColumn("artist_name", F.lit(None).cast("string"))
    requests = spark.createDataFrame([(1, "the and", "or", 1), (2, "the and", "and", None)], "query_id long, query string, mode string, offset int")
    got = [tuple(r) for r in sr.compat_search(index, requests).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, "y", None, None, 5), (1, 2, "z", None, 6.0, 5), (1, 3, "x", None, 1.0, 5), (2, 1, "z", None, 6.0, 2), (2, 2, "x", None, 1.0, 2)]


@pytest.mark.parametrize("block", [40, 10_000])
def test_deep_pages_of_any_blocks(index, asked, block, monkeypatch):
    monkeypatch.setattr(sr, "DEEP_OFFSET", 5)
    monkeypatch.setattr(sr, "RANKED_POSTINGS", block)
    ranking = sr.full_ranking(sr.hits(plain_scores(index, asked)))
    want = ranking.where("rank BETWEEN 31 AND 50").collect()
    got = sr.answer(index, asked.withColumn("page_offset", F.lit(31))).select("query_id", "rank", "song_id", "score").collect()
    assert sorted(got) == sorted(want) and want


def asked_often(spark):
    """An index of 3,000 songs with two common words, and 40 questions for both."""
    index = spark.range(3000).select(F.col("id").alias("song_id"), F.explode(F.array(F.lit("the"), F.lit("and"))).alias("token"), F.rand(1).alias("tfidf"))
    index = index.withColumn("song_name", F.concat(F.lit("s"), "song_id")).withColumn("artist_name", F.lit("a"))
    return index, spark.range(40).select(F.col("id").alias("query_id"), F.concat(F.lit("the and w"), "id").alias("query"), F.lit("or").alias("mode"), F.lit(1).alias("offset"))


@pytest.mark.parametrize("job, most", [
    (lambda index, requests: sr.hit_counts(sr.normalize_requests(requests), index), 30_000),
    (lambda index, requests: sr.question_hits(index, sr.normalize_requests(requests)), 30_000),
    (sr.search, 60_000), (sr.compat_search, 120_000)])
def test_many_tasks_do_not_each_copy_the_postings(spark, monkeypatch, job, most):
    monkeypatch.setattr(blocks, "TASK_MATCHES", 20)
    index, requests = asked_often(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert 0 < moved_rows(spark, job(index, requests)) < most
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_legacy_search_of_far_pages(spark, monkeypatch):
    monkeypatch.setattr(sr, "DEEP_OFFSET", 5)
    index, requests = asked_often(spark)
    got = sr.compat_search(index, requests.limit(2).withColumn("offset", F.when(F.col("query_id") == 0, 2991).otherwise(3001)))
    assert sorted((r.query_id, r["rank"], r.total) for r in got.collect()) == [(0, i, 6000) for i in range(2991, 3001)]


def test_equal_questions_of_a_block_are_answered_once():
    answered = []

    def counting(block, terms, *how):
        answered.append(terms)
        return blocks.hits(block, terms, *how)

    schema = pa.schema([("bucket", pa.int32()), ("t", pa.int64()), ("doc", pa.int64()), ("w", pa.float64()), ("n", pa.int32()),
                        ("query_id", pa.int64()), ("terms", pa.string()), ("all_terms", pa.bool_()), ("most", pa.int64())])
    postings = [{"bucket": b, "t": 1, "doc": 10 * b + d, "w": 0.5, "n": 1} for b in (0, 1) for d in (1, 2)]
    asks = [{"bucket": b, "query_id": q, "terms": "1", "all_terms": False, "most": 0} for b in (0, 1) for q in (5, 6, 7)]
    rows = pa.RecordBatch.from_pylist(sorted(postings + asks, key=lambda r: r["bucket"]), schema)
    run = blocks._answers(counting, 6, False, 0, ["query_id", "doc", "score", "n_matched"])
    found = pa.Table.from_batches(list(run(iter([rows])))).select(["query_id", "doc"]).to_pylist()
    assert sorted((r["query_id"], r["doc"]) for r in found) == [(q, d) for q in (5, 6, 7) for d in (1, 2, 11, 12)]
    assert answered == [[1], [1]]  # once in each block
