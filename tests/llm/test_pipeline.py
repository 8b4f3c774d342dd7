"""The whole pipeline on documents made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

CLASHING = ["gone", "hit", "gone_lines", "lines_dropped", "of", "who", "doc", "row"]


def test_copies_and_unwanted_languages_go(spark, tmp_path, monkeypatch):
    r = random.Random(8)
    english, french = "the of and to in is that it was for on are with as his they at be this from".split(), "le de un et être avoir que pour dans ce il qui ne sur se pas plus par je avec".split()
    line = lambda words: " ".join(r.choice(words) + r.choice(["", "", "s", "ly", str(r.randint(0, 99))]) for _ in range(14))
    text = lambda words, n=12: "\n".join(line(words) for _ in range(n))
    rows = [(i, text(english), "en") for i in range(40)] + [(100 + i, text(french), "fr") for i in range(40)]
    lines = rows[3][1].split("\n")
    rows.append((200, "\n".join([*lines[:5], line(english), *lines[6:]]), "en"))  # a copy with one edited line
    footer = "subscribe to the letter of this house and get all news first for free today"
    rows += [(300 + i, f"{text(english)}\n{footer}", "en") for i in range(3)]
    rows += [(400, f"{text(english, 3)}\n{(passage := line(english))}", "en"), (401, None, "en"), (402, "", None), (None, text(english), None)]
    docs = spark.createDataFrame([(*x, "s", 0) for x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.lit(7).alias(c) for c in CLASHING]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ["en"])

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, kept = kept.columns, stage(spark, kept, str(tmp_path))
        assert kept.columns == columns, name
    texts = {x.doc_id: x.text for x in kept.collect()}
    assert set(texts) == {*range(40), 300, 301, 302, None}
    assert [footer in texts[300 + i] for i in range(3)] == [True, False, False] and all(texts[i] == rows[i][1] for i in range(40))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in packed.select("doc_id").distinct().collect()} == set(texts)
