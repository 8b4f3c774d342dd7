"""One interactive query: same answer as the batch search, and a term filter at the scan."""

from pyspark.sql import functions as F

from verso.plans import lyrics


def test_single_query_matches_batch_and_pushes_filter(spark, sf001):
    reqs = lyrics.requests(spark, sf001).where("offset = 1 AND query IS NOT NULL").limit(3).collect()
    batch = lyrics.lyrics_search_requests(spark, sf001)
    for r in reqs:
        one = lyrics.search_query(spark, sf001, r.query, r.mode or "and", 1)
        want = batch.where(F.col("query_id") == r.query_id).drop("query_id")
        assert one.exceptAll(want).isEmpty() and want.exceptAll(one).isEmpty()
    plan = lyrics.search_query(spark, sf001, "love you", "or")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tfidf" in line]
    assert scans and all("PushedFilters:" in line and "In(token" in line.split("PushedFilters:")[1] for line in scans)
