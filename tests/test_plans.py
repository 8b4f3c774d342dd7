"""Plan checks: core jobs stay in the JVM, and results do not depend on partitioning."""

import pytest

from verso.operators import grams as gr
from verso.plans import comments, lyrics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lyrics.lyrics_index_build, lyrics.lyrics_search_requests, lyrics.lyrics_search_page_summary,
    lyrics.search_full_ranking, comments.comments_sanitize, comments.comment_gram_counts,
    comments.comments_upsert_latest, comments.comment_search, comments.subreddit_top_bigrams,
], ids=lambda f: f.__name__)
def test_core_jobs_have_no_python_evaluation(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_top_bigrams_limit_each_group_before_the_shuffle(spark, sf001):
    plan = executed_plan(comments.subreddit_top_bigrams(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_index_scan_reads_only_needed_columns(spark, sf001):
    plan = executed_plan(lyrics.lyrics_search_or(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tfidf" in line]
    assert scans and all("song_name" not in line and "doc_freq" not in line for line in scans)


def test_partition_count_does_not_change_cleaning(spark, sf001):
    c = comments.comments(spark, sf001).select("id", "retrieved_on", "body")
    a = gr.sanitize(c.coalesce(1), "body", ["id", "retrieved_on"])
    b = gr.sanitize(c.repartition(13), "body", ["id", "retrieved_on"])
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_search_prunes_index_buckets(spark, sf001):
    from verso.operators import search as sr

    df = sr.search(lyrics.index_postings(spark, sf001), lyrics.requests(spark, sf001))
    plan = executed_plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tfidf" in line]
    assert any("dynamicpruningexpression(token_bucket" in line for line in scans)
    one = lyrics.search_query(spark, sf001, "love you", "or")
    scans = [line for line in executed_plan(one).splitlines() if "FileScan parquet" in line and "tfidf" in line]
    assert scans and all("PartitionFilters: [token_bucket" in line for line in scans)
