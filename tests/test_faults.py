"""Values that once went wrong: late batch names, large offsets, line ends, bare prefixes, empty names."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from verso.functions import text as X
from verso.operators import search as sr
from verso.sources.csv import read_csv, write_csv


def test_offsets_near_the_integer_limit(spark):
    index = spark.createDataFrame([("sun", i, 1.0) for i in range(30)], "token string, song_id long, tfidf double")
    requests = spark.createDataFrame([(1, "sun", "or", 2147483640, None), (2, "sun", "or", 21, None)],
                                     "query_id long, query string, mode string, offset int, requested_at timestamp")
    page = sr.search(index, requests).collect()
    assert {r.query_id for r in page} == {2} and len(page) == 10


def test_line_ends_inside_the_first_quoted_field(spark, tmp_path):
    rows = [("a\rb", 1), ("c\r\nd", 2), ("e\nf", 3)]
    df = spark.createDataFrame(rows, "s string, n int").coalesce(1)
    write_csv(df, str(tmp_path / "c"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "c"), df.schema).collect())) == sorted(rows)


def test_bare_url_prefix_goes(spark):
    df = spark.createDataFrame([("see http:// or https://, x",)], "t string")
    assert df.select(X.remove_urls("t")).first()[0] == "see  or , x"


def test_empty_author_counts(spark, tmp_path):
    from verso.operators import sketches as sk

    df = spark.createDataFrame([("s", ""), ("s", "u"), ("t", "")], "g string, v string").withColumn("v", F.concat(F.lit("a"), "v"))
    assert {r.g: round(r.n) for r in sk.approx_distinct(df, "g", "v", "n").collect()} == {"s": 2, "t": 1}
