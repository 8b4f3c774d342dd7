"""Comment corpus jobs: cleaning, current versions, grams, labels, threads and search.

Every job takes ``(spark, data_dir)`` with the raw tables stored as ``<name>.parquet``.
Jobs over "the corpus" use one current version per comment id (``latest_versions``);
jobs over "every comment row" keep the dump's repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verso.functions import text as X
from verso.operators import classify as cl
from verso.operators import comments as cm
from verso.operators import grams as gr
from verso.operators import index as ix
from verso.operators import labels as lb
from verso.operators import search as sr
from verso.operators import validate as va
from verso.operators.phrases import phrase_matches
from verso.schemas import COMMENT_FIELDS
from verso.session import ensure_parallelism, work_path
from verso.sources import store
from verso.sources.convert import convert_once
from verso.sources.tables import read_table

COMMENT_INDEX_LAYOUT = "comment-index-v5"

# Per-comment columns carried on every posting of the comment index.
COMMENT_DOC_ATTRS = ["subreddit", "link_id"]


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")


def corpus(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One current version per comment id, with all columns or only those named."""
    return cm.latest_versions(comments(spark, data_dir), columns=list(columns) or None)


def comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row, spread over all cores for per-row text work."""
    return ensure_parallelism(comments(spark, data_dir))


def _per_row(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    c = comment_rows(spark, data_dir)
    return c.select("id", "retrieved_on", expr(F.col("body")).alias(name))


# --- cleaning, one output row per comment row -------------------------------------


def _one_cleaned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the four cleaned strings; the other three are pruned from the plan."""
    return comments_sanitize(spark, data_dir).select("id", "retrieved_on", name)


def comments_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row cleaned into parsed text, unigrams, bigrams and trigrams."""
    return gr.sanitize(comment_rows(spark, data_dir), "body", ["id", "retrieved_on"])


def comments_sanitize_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row cleaned by the legacy cleaner's rules, quirks included."""
    return gr.sanitize_compat(comment_rows(spark, data_dir), "body", ["id", "retrieved_on"])


def comments_ngram_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment row with ``[unigrams, bigrams, trigrams]`` as one nested array."""
    return gr.ngram_arrays(comment_rows(spark, data_dir), "body", ["id", "retrieved_on"])


def body_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "text", X.normalize_text)


def body_markdown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "text", X.strip_markdown_links)


def body_url_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "text", X.remove_urls)


def comment_parsed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_cleaned(spark, data_dir, "parsed_text")


def comment_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_cleaned(spark, data_dir, "unigrams")


def comment_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_cleaned(spark, data_dir, "bigrams")


def comment_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_cleaned(spark, data_dir, "trigrams")


def comments_schema_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine comment rows with a null in any of the 17 required fields.

    Passing rows go to the clean table and failing rows (with ``missing_fields``) to the
    quarantine table, both in one committed store version; the failures are returned.
    """
    good, bad = va.split_by_nulls(comments(spark, data_dir), COMMENT_FIELDS)
    version = store.write_version(
        spark, work_path(spark, "comments", data_dir, "validated"), {"clean": good, "quarantine": bad}
    )
    return spark.read.parquet(version + "/quarantine").select("id", "retrieved_on", "missing_fields")


# --- current versions and re-crawls ----------------------------------------------


def comments_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per comment id, the latest crawl winning."""
    return corpus(spark, data_dir).select(
        "id", "author", "body", "created_utc", "edited", "link_id", "parent_id", "retrieved_on", "score", "subreddit"
    )


def merge_batches(spark: SparkSession, batches: list[tuple[str, DataFrame]], target: str) -> DataFrame:
    """Merge comment batches, in order, into the current-comments table at ``target``.

    Each batch is reduced to its latest version per id and written once under its own
    name (``convert_once``), so a batch already merged is skipped and a restart after a
    stop resumes with the first unmerged batch; merging a batch twice changes nothing.
    The table is read as the latest version per id over all merged batches.
    """
    for name, batch in batches:
        convert_once(spark, lambda b=batch: cm.latest_versions(b), f"{target.rstrip('/')}/batch={name}")
    return current_table(spark, target)


def current_table(spark: SparkSession, target: str) -> DataFrame:
    """The merged current-comments table at ``target``: latest crawl per id."""
    from verso.schemas import COMMENTS
    from verso.sources import merged

    return merged.read_merged(spark, target, COMMENTS, cm.latest_versions)


def compact_table(spark: SparkSession, target: str) -> str | None:
    """Fold the merged batches at ``target`` into a snapshot, so reads skip them."""
    from verso.schemas import COMMENTS
    from verso.sources import merged

    return merged.compact(spark, target, COMMENTS, cm.latest_versions)


def comments_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.duplicate_id_profile(comments(spark, data_dir))


def comments_with_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = read_table(spark, data_dir, "submissions")
    return cm.with_submission(corpus(spark, data_dir), subs).select(
        "id", "link_id", "title", "submission_author", "submission_score"
    )


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.thread_depth(corpus(spark, data_dir))


def comment_trimmed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current comment split into whitespace tokens trimmed of outer punctuation."""
    c = corpus(spark, data_dir, "id", "body")
    return c.select("id", F.posexplode(X.trimmed_pieces(F.col("body"))).alias("_p", "token")).select(
        "id", (F.col("_p") + 1).cast("int").alias("pos"), "token"
    )


# --- grams ------------------------------------------------------------------------


def comment_gram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.gram_counts(corpus(spark, data_dir, "id", "body"))


def subreddit_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.top_grams_per_group(corpus(spark, data_dir, "id", "body", "subreddit"), "subreddit", n=2, k=10)


# --- labels -----------------------------------------------------------------------


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_labels")


def label_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.id_conflicts(labels(spark, data_dir))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.value_counts(labels(spark, data_dir))


def labeled_comment_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistent hand labels joined to the cleaned grams of the comments they label."""
    lab = lb.consistent_labels(labels(spark, data_dir))
    c = corpus(spark, data_dir, "id", "body").select(F.col("id").alias("Input_id"), "body")
    j = lab.join(c, "Input_id")
    return gr.sanitize(j, "body", ["Input_id", *lb.LABEL_COLUMNS]).select(
        "Input_id", *lb.LABEL_COLUMNS, "unigrams", "bigrams", "trigrams"
    )


# --- comment search index ---------------------------------------------------------


def comment_postings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted postings ``(id, token, count)`` of the current comments."""
    return ix.count_postings(corpus(spark, data_dir, "id", "body"), "id", "body")


def comment_postings_with_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted postings of the current corpus carrying ``subreddit`` and ``link_id``."""
    c = corpus(spark, data_dir, "id", "body", *COMMENT_DOC_ATTRS)
    return ix.count_postings(c, "id", "body", COMMENT_DOC_ATTRS)


def comment_index_from(spark: SparkSession, data_dir: str, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(index rows, per-comment docs) from stored counted postings.

    N is the number of distinct comment ids, read from the id column of the dump (the
    corpus has one row per id), so the current-version aggregation is not run again.
    """
    n_docs = comments(spark, data_dir).agg(F.count_distinct("id").cast("bigint").alias("_n_docs"))
    docs = postings.select("id", *COMMENT_DOC_ATTRS).dropDuplicates(["id"])
    return ix.index_from_postings(postings, n_docs, "id", COMMENT_DOC_ATTRS), docs


def comment_index_store(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "comments", data_dir, COMMENT_INDEX_LAYOUT)


def stored_comment_index(spark: SparkSession, data_dir: str, rebuild: bool = False) -> str:
    """The committed comment index version for ``data_dir``, building one if none exists.

    The counted postings are written first into the new version (``counts``); the index
    (``postings``, partitioned by token bucket and sorted by token) and ``docs`` are then
    built from that table, so the current-version aggregation and the tokenizing run
    once. The version is committed after all three tables are written.
    """
    base = comment_index_store(spark, data_dir)
    version = None if rebuild else store.current_version(spark, base)
    if version is None:
        version = store.new_version(base)
        store.write_tables(version, {"counts": comment_postings_with_attrs(spark, data_dir)})
        idx, docs = comment_index_from(spark, data_dir, spark.read.parquet(version + "/counts"))
        store.write_tables(
            version, {"postings": ix.bucketed_for_storage(idx, "id"), "docs": docs},
            partition_by={"postings": [ix.BUCKET]},
        )
        store.commit(spark, version)
    return version


def comment_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the TF-IDF index over the current comments."""
    version = stored_comment_index(spark, data_dir, rebuild=True)
    return spark.read.parquet(version + "/postings").select(
        "token", "id", "tf", "doc_freq", "subreddit", "link_id", "tfidf"
    )


def comment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered against the comment index."""
    version = stored_comment_index(spark, data_dir)
    idx = spark.read.parquet(version + "/postings")
    page = sr.search(idx, read_table(spark, data_dir, "search_requests"), doc="id")
    subs = spark.read.parquet(version + "/docs").select("id", "subreddit")
    return page.join(subs, "id", "left").select("query_id", "rank", "id", "subreddit", "score", "total")


def comment_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered as an exact phrase, whatever its mode."""
    words = lambda text: F.transform(X.trimmed_pieces(F.col(text)), F.lower)
    asked = read_table(spark, data_dir, "search_requests").dropDuplicates(["query_id"]).select(
        "query_id", F.coalesce("offset", F.lit(1)).alias("page_offset"), words("query").alias("phrase")).where("page_offset >= 1 AND size(phrase) > 0")
    # Common phrases are asked for often and have many hits: each phrase and page is found once, for all its requests.
    same = ["phrase", "page_offset"]
    questions = asked.groupBy(*same).agg(F.min("query_id").alias("question"))
    docs = corpus(spark, data_dir, "id", "body").select("id", words("body").alias("words"))
    hits = phrase_matches(docs, asked.select("phrase").distinct())
    found = store.write_version(spark, work_path(spark, "comments", data_dir, "phrases"), {
        "hits": questions.join(hits, "phrase").select(F.col("question").alias("query_id"), "id", F.col("n_matches").alias("score"), "page_offset")})
    pages = sr.for_requests(sr.kept_pages(spark.read.parquet(found + "/hits"), "id"), asked.join(questions, same).select("query_id", "question"))
    return pages.select("query_id", "rank", "id", F.col("score").alias("n_matches"), "total")


# --- approximate counts -------------------------------------------------------------


def approx_subreddit_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters per subreddit (null and '[deleted]' authors left out)."""
    from verso.operators import sketches as sk

    c = comments(spark, data_dir)
    a = F.when(F.col("author").isNotNull() & (F.col("author") != "[deleted]"), F.concat(F.lit("a"), F.col("author")))  # sketches skip empty strings
    return sk.approx_distinct(c.select("subreddit", a.alias("_author")), "subreddit", "_author", "est_authors")


# Share of all bigram uses that makes a bigram heavy.
HEAVY_SHARE = 0.001


def approx_bigram_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigrams making up at least 0.1% of all bigram uses in the cleaned corpus."""
    t = gr.with_tokens(corpus(spark, data_dir, "body"), "body")
    uses = t.select(F.explode(X.ngram_array("_tokens", 2)).alias("gram"))
    counts = uses.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))  # one row
    return counts.join(F.broadcast(total), F.col("n") >= HEAVY_SHARE * F.col("total")).select("gram", F.col("n").cast("double").alias("est_count"))


# --- stance classifier --------------------------------------------------------------


def stance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand labels of both label sets, one row per comment id whose rows all agree."""
    return lb.consistent_labels(labels(spark, data_dir).unionByName(read_table(spark, data_dir, "stance_labels")))


def _scored_stances(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Every current comment with these attributes and its stance for each label that could be learned."""
    c = corpus(spark, data_dir, "id", "body", *attributes)
    grams = F.coalesce(F.flatten("grams"), F.array().cast("array<string>")).alias("grams")
    docs = gr.ngram_arrays(c, "body", ["id", *attributes]).select("id", *attributes, grams)
    lab = stance_labels(spark, data_dir)
    labelled = lab.join(docs.select(F.col("id").alias("Input_id"), "grams"), "Input_id")
    return cl.score(cl.train(labelled, lb.LABEL_COLUMNS), docs, ["id", *attributes])


def comment_stance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one stance model per label on the labelled comments and score every comment.

    Returns ``id, label_name, stance, p_against, p_neutral, p_for`` for every current
    comment and each label that has labelled examples.
    """
    return _scored_stances(spark, data_dir)


def comment_stance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stances per subreddit, day of posting and label, over all current comments.

    A label without examples to learn from has rows too, with no stance counted.
    """
    scored = _scored_stances(spark, data_dir, "subreddit", "created_utc")
    day = F.to_date(F.timestamp_seconds("created_utc")).alias("day")
    tally = {f"n_{name}": F.count_if(F.col("stance") == stance) for name, stance in zip(["neg", "neutral", "pos"], cl.STANCES, strict=True)}
    counts = scored.groupBy("subreddit", day, "label_name").agg(F.count(F.lit(1)).alias("n_comments"), *[n.alias(c) for c, n in tally.items()])
    per_day = counts.groupBy("subreddit", "day").agg(
        F.max("n_comments").alias("n_comments"), F.map_from_entries(F.collect_list(F.struct("label_name", F.struct(*tally)))).alias("told"))
    found = lambda c: F.coalesce(F.col("told")[F.col("label_name")][c], F.lit(0)).alias(c)
    every = per_day.withColumn("label_name", F.explode(F.array(*map(F.lit, lb.LABEL_COLUMNS))))
    return every.select("subreddit", "day", "label_name", "n_comments", *map(found, tally))
