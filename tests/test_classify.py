"""Stance classifier: held-out accuracy on labelled comments built here."""

import random

from pyspark.sql import functions as F

from verso.operators import classify as cl
from verso.operators import grams as gr
from verso.plans import comments
from verso.schemas import COMMENT_LABELS


def test_held_out_accuracy(spark):
    rnd = random.Random(5)
    # Made-up comments: the stance shows in which words are used; filler words are shared.
    cue = {-1: ["terrible", "reject", "against"], 0: ["maybe", "unsure", "neutral"], 1: ["great", "support", "love"]}
    filler = ["the", "vote", "bill", "today", "people", "city", "plan", "news"]
    rows = []
    for i in range(600):
        y = rnd.choice([-1, 0, 1])
        words = rnd.sample(filler, 4) + rnd.sample(cue[y], 2)
        rnd.shuffle(words)
        rows.append((f"c{i}", " ".join(words) + ".", y))
    df = spark.createDataFrame(rows, "id string, body string, labeldem int")
    grams = gr.ngram_arrays(df, "body", ["id", "labeldem"]).withColumn("grams", F.flatten("grams"))
    train, test = grams.randomSplit([0.7, 0.3], seed=1)
    model = cl.train(train, ["labeldem"])
    scored = cl.score(model, test, ["id", "labeldem"])
    acc = cl.accuracy(scored, "labeldem").first().accuracy
    assert acc >= 0.9
    probs = scored.select((F.col("p_against") + F.col("p_neutral") + F.col("p_for")).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-6 for r in probs)


def test_labels_without_examples_count_no_stance(spark, tmp_path):
    """Comments and labels made up for the test; only one label column has codes to learn from."""
    rows = [(f"c{i}", "love it" if i % 2 else "reject it", 86_400 * (i % 3), i) for i in range(12)] + [("gone", None, 0, 1)]
    spark.createDataFrame(rows, "id string, body string, created_utc long, retrieved_on long").withColumn("subreddit", F.lit("s")).withColumn("score", F.lit(1)).write.parquet(f"{tmp_path}/comments.parquet")
    known = spark.createDataFrame([(f"c{i}", 1 if i % 2 else -1, -99, -99) for i in range(8)], COMMENT_LABELS)
    known.write.parquet(f"{tmp_path}/stance_labels.parquet")
    known.limit(0).write.parquet(f"{tmp_path}/comment_labels.parquet")
    got = {(str(r.day), r.label_name): tuple(r)[3:] for r in comments.comment_stance_trend(spark, str(tmp_path)).collect()}
    assert len(got) == 9 and got["1970-01-02", "labelgop"] == (4, 0, 0, 0) and got["1970-01-02", "labeldem"] == (4, 2, 0, 2)
    assert sum(got["1970-01-01", "labeldem"][1:]) == 5
