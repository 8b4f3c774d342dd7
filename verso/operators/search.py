"""Ranked AND / OR keyword search over a TF-IDF index, for a whole table of requests.

A request is ``(query_id, query, mode, offset)``. Its terms are the whitespace pieces of
the query, trimmed of ASCII punctuation at both ends, lowercased and de-duplicated. The
mode is OR when it equals 'or' ignoring case, else AND. A null offset means 1 and an
offset below 1 makes the request unanswerable. Stored tokens are compared exactly.

The plan for a table of requests (rather than one request at a time):

1. ``normalize_requests``: one row per query_id (a small aggregation), terms computed
   once per request.
2. ``request_terms``: explode to ``(query_id, term)``, carrying mode, term count and
   offset so later steps need no join back to the requests.
3. ``distinct_questions``: requests for the same terms are one question, answered once.
4. ``term_matches``: an equi-join of the index with the terms on token (and token
   bucket, for a stored index, so dynamic partition pruning skips bucket folders no term
   falls in). Only token, document id and tfidf are read from the index (column
   pruning).
5. ``blocks.ask``: sum of tfidf per question and document. A question for common words
   matches most documents, so matches by far outnumber postings. Postings are therefore dealt
   over the tasks by document first, and matches are added up in arrays inside a task.
6. A task passes on the best hits of each question in its documents and their number, so a
   page is picked from few rows. Pages beyond ``DEEP_OFFSET`` would need most hits. They are cut
   inside the task while one block holds all postings, else from a sort of the hits over all tasks (``deep_pages``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verso.functions.text import compat_query_terms, query_terms, search_mode
from verso.operators import blocks
from verso.operators.index import BUCKET, token_bucket
from verso.operators.rank import page_within_groups, ranks_within_groups
from verso.session import ensure_checkpoint_dir

PAGE_SIZE = 20
SCORE_DECIMALS = 6
DEEP_OFFSET = 10_000
TASK_MATCHES = 2_000_000  # matches that one task adds up, at most roughly
DOC_PARTS = 32  # at most; each part passes on the best documents of every question
PART_MATCHES = 100_000  # matches that make another part of the documents worth a task
RANKED_POSTINGS = 8_000_000  # of a block whose hits are all ranked
BROADCAST_TERMS = 1_000_000  # questions' terms sent to all tasks at once


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct query_id with its resolved mode, offset and terms.

    Columns: query_id, mode, page_offset, terms, n_terms, valid, reason. Rows repeated
    under one query_id are copies of one request, so any one of them stands for it.
    """
    r = requests.select("query_id", "query", "mode", "offset").dropDuplicates(["query_id"])
    page_offset = F.coalesce(F.col("offset"), F.lit(1)).cast("int")
    terms = query_terms(F.col("query"))
    out = r.select(
        "query_id",
        search_mode(F.col("mode")).alias("mode"),
        page_offset.alias("page_offset"),
        terms.alias("terms"),
    ).withColumn("n_terms", F.size("terms").cast("int"))
    valid = F.col("page_offset") >= 1
    return out.withColumn("valid", valid).withColumn(
        "reason", F.when(~valid, F.lit("bad_offset")).cast("string")
    )


def answerable(requests_norm: DataFrame) -> DataFrame:
    """Requests that can be answered (offset at least 1)."""
    return requests_norm.where(F.col("valid"))


def request_terms(requests_norm: DataFrame) -> DataFrame:
    """``(query_id, term, n_terms, mode, page_offset)`` for every term of every request."""
    return requests_norm.select(
        "query_id", F.explode("terms").alias("term"), "n_terms", "mode", "page_offset"
    )


def term_matches(index: DataFrame, terms: DataFrame, doc: str = "song_id") -> DataFrame:
    """Index rows whose token equals a request's term, with the request's columns.

    A stored index carries its token bucket as a partition column; the join then also
    matches on the bucket, so Spark prunes the index folders no term falls in.
    """
    if BUCKET in index.columns:
        idx = index.select(F.col(BUCKET), F.col("token"), F.col(doc), F.col("tfidf"))
        t = terms.withColumn("_term_bucket", token_bucket(F.col("term")))
        cond = (t["_term_bucket"] == idx[BUCKET]) & (t["term"] == idx["token"])
        return t.join(idx, cond).drop("term", "_term_bucket", BUCKET)
    idx = index.select(F.col("token"), F.col(doc), F.col("tfidf"))
    return terms.join(idx, terms["term"] == idx["token"]).drop("term")


def score_sums(matches: DataFrame, doc: str = "song_id", also: Sequence[str] = ()) -> DataFrame:
    """Per ``(query_id, doc)``: ``score`` (sum of tfidf, null as 0) and ``n_matched``.

    The index holds one row per ``(doc, token)``, so the row count is the number of
    distinct terms matched. ``also`` names columns to keep that follow from the two.
    """
    # Grouping only by (query_id, doc) and carrying the request's facts as fixed-width
    # maxima keeps the aggregation a hash aggregate over two keys.
    agg = matches.groupBy("query_id", doc, *also).agg(
        F.sum(F.coalesce(F.col("tfidf"), F.lit(0.0))).alias("score"),
        F.count(F.lit(1)).cast("int").alias("n_matched"),
        F.max("n_terms").alias("n_terms"),
        F.max("page_offset").alias("page_offset"),
        F.max((F.col("mode") == "or").cast("int")).alias("_or"),
    )
    return agg.select(
        "query_id", "n_terms", F.when(F.col("_or") == 1, "or").otherwise("and").alias("mode"),
        "page_offset", doc, "score", "n_matched", *also,
    )


def distinct_questions(requests_norm: DataFrame, *facts: str) -> tuple[DataFrame, DataFrame]:
    """Requests with the same terms and ``facts`` (of mode and page_offset) as one question each.

    Returns the questions, shaped like ``requests_norm``, and who asks them (query_id, question). A
    question has the smallest query_id of its requests. Without mode, it is in OR mode;
    without page_offset, it is for the first page. Requests without terms ask nothing.
    """
    plain = {"mode": F.lit("or"), "page_offset": F.lit(1)}
    r = answerable(requests_norm).where("n_terms > 0").select(
        "query_id", F.array_sort("terms").alias("terms"), "n_terms", *[F.col(c) if c in facts else v.alias(c) for c, v in plain.items()])
    keys = ["terms", "n_terms", "mode", "page_offset"]
    first = r.groupBy(*keys).agg(F.min("query_id").alias("question"))
    return first.withColumnRenamed("question", "query_id"), r.join(first, keys).select("query_id", "question")


def one_term_any_mode(requests_norm: DataFrame) -> DataFrame:
    """Requests with one term put in OR mode, which finds the same as AND mode."""
    return requests_norm.withColumn("mode", F.when(F.col("n_terms") == 1, "or").otherwise(F.col("mode")))


def for_requests(answers: DataFrame, asked: DataFrame) -> DataFrame:
    """Answers to questions, repeated for each request that asks them (see ``distinct_questions``)."""
    return asked.join(answers.withColumnRenamed("query_id", "question"), "question").drop("question")


def dealt_matches(index: DataFrame, questions: DataFrame, doc: str = "song_id") -> list[DataFrame]:
    """``term_matches`` of questions in parts, each made where it is needed, with the rows' ``_bucket``.

    A bucket holds some documents and some questions, and is whole in one task. Only postings are
    moved, once for each group of questions that needs them, never their matches.
    """
    terms = request_terms(questions)
    times = terms.groupBy("term").agg(F.count(F.lit(1)).alias("times"))
    n_terms = times.agg(F.sum("times")).first()[0] or 0
    n_matches = term_matches(index, times, doc).agg(F.sum("times")).first()[0] or 0
    doc_parts = min(1 + n_matches // PART_MATCHES, DOC_PARTS)
    rounds = 1 + n_terms // BROADCAST_TERMS
    parts = max(rounds, 1 + n_matches // (TASK_MATCHES * doc_parts))
    terms = terms.withColumn("_part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
    bucket = (F.col("_part") * doc_parts + F.pmod(F.xxhash64(doc), F.lit(doc_parts))).alias("_bucket")

    def matches(some: DataFrame) -> DataFrame:
        needed = term_matches(index, some.select("term", "_part").distinct(), doc)
        dealt = needed.select("_part", "token", doc, "tfidf", bucket).repartition(-(-doc_parts * parts // rounds), "_bucket")
        return dealt.join(F.broadcast(some.withColumnRenamed("term", "token")), ["_part", "token"])

    return [matches(terms.where(F.col("_part") % rounds == i)) for i in range(rounds)]


def asked_of(kind: Callable, index: DataFrame, questions: DataFrame, doc: str = "song_id", **options) -> tuple[DataFrame, int]:
    """``blocks.ask`` about questions or answerable requests, with scores compared as in ``rank_order``."""
    return blocks.ask(kind, lambda terms: term_matches(index, terms, doc), questions, doc, digits=SCORE_DECIMALS, **options)


def question_hits(index: DataFrame, questions: DataFrame, doc: str = "song_id") -> DataFrame:
    """Every hit of questions or answerable requests in their own mode: ``query_id, doc, score, n_matched``."""
    return asked_of(blocks.hits, index, questions, doc)[0].withColumnRenamed("doc", doc)


def question_totals(index: DataFrame, questions: DataFrame, doc: str = "song_id") -> DataFrame:
    """``(query_id, or_total, and_total)``: documents with any term and with every term, for questions with hits."""
    found, _ = asked_of(blocks.totals, index, questions, doc)
    return found.groupBy("query_id").agg(F.sum("any").alias("or_total"), F.sum("every").alias("and_total"))


def best_page(found: DataFrame, order: Sequence[Column], total: Column, size: int = PAGE_SIZE) -> DataFrame:
    """The requested page and its ``total`` from the best hits of each block."""
    question = Window.partitionBy("query_id")
    ranked = found.withColumn("rank", F.row_number().over(question.orderBy(*order)) + F.col("skipped")).withColumn("total", F.sum(total).over(question))
    return ranked.where((F.col("rank") > F.col("most") - size) & (F.col("rank") <= F.col("most")))


def hits(scores: DataFrame, mode: str | None = None) -> DataFrame:
    """Songs that answer a request: any term (OR) or every term (AND).

    ``mode=None`` uses each request's own mode; 'or' / 'and' force one for all.
    """
    every = F.col("n_matched") == F.col("n_terms")
    if mode is None:
        keep = (F.col("mode") == "or") | every
    elif mode == "or":
        keep = F.lit(True)
    else:
        keep = every
    return scores.where(keep)


def rank_order(doc: str = "song_id") -> list[Column]:
    """Score rounded to 6 decimals descending, then document id ascending."""
    return [F.round(F.col("score"), SCORE_DECIMALS).desc(), F.col(doc).asc()]


def hit_totals(found: DataFrame) -> DataFrame:
    """``(query_id, total)``: hit count per request (requests without hits are absent)."""
    return found.groupBy("query_id").agg(F.count(F.lit(1)).alias("total"))


def result_pages(found: DataFrame, doc: str = "song_id", size: int = PAGE_SIZE) -> DataFrame:
    """The requested page of every request: ``query_id, rank, doc, score, total``."""
    lo = F.col("page_offset").cast("bigint")
    hi = lo + (size - 1)
    page = page_within_groups(found, ["query_id"], rank_order(doc), lo, hi, tie_free=doc, size_col="total", dealt="_bucket" in found.columns)
    return page.select("query_id", F.col("rank").cast("int"), doc, "score", F.col("total").cast("bigint"))


def deep_pages(found: DataFrame, doc: str = "song_id", size: int = PAGE_SIZE) -> DataFrame:
    """``result_pages`` for offsets of any size: hits are sorted over all tasks, none holds a whole request."""
    totals = hit_totals(found).select(F.col("query_id").alias("_qid"), "total")
    asked = found.join(totals, F.col("query_id") == F.col("_qid")).where("page_offset <= total")
    ranked = ranks_within_groups(asked.select("query_id", doc, "score", "page_offset", "total"), ["query_id"], rank_order(doc))
    page = ranked.where((F.col("rank") >= F.col("page_offset")) & (F.col("rank") < F.col("page_offset") + size))
    return page.select("query_id", "rank", doc, "score", "total")


def full_ranking(found: DataFrame, doc: str = "song_id") -> DataFrame:
    """Every hit of every request with its rank: ``query_id, rank, doc, score``."""
    ranked = ranks_within_groups(found.select("query_id", doc, "score"), ["query_id"], rank_order(doc))
    return ranked.select("query_id", "rank", doc, "score")


def every_rank(index: DataFrame, requests_norm: DataFrame, doc: str = "song_id") -> DataFrame:
    """``full_ranking`` of answerable requests. While one block holds all documents, hits are ranked where they are found."""
    found, parts = asked_of(blocks.ranked, index, requests_norm, doc, block=RANKED_POSTINGS, whole=True)
    found = found.withColumnRenamed("doc", doc).select("query_id", "rank", doc, "score")
    return found if parts == 1 else full_ranking(found.drop("rank"), doc)


def answer(index: DataFrame, requests_norm: DataFrame, doc: str = "song_id", size: int = PAGE_SIZE) -> DataFrame:
    """The page of every normalised request: ``query_id, rank, doc, score, total``."""
    questions, asked = distinct_questions(one_term_any_mode(requests_norm), "mode", "page_offset")
    last = F.col("page_offset").cast("bigint") + (size - 1)

    def best(some: DataFrame, **dealt) -> tuple[DataFrame, int]:
        found, parts = asked_of(blocks.best, index, some, doc, most=last, size=size, **dealt)
        return best_page(found.withColumnRenamed("doc", doc), rank_order(doc), F.col("hits"), size).select("query_id", F.col("rank").cast("int"), doc, "score", "total"), parts

    pages, _ = best(questions.where(F.col("page_offset") <= DEEP_OFFSET))
    far = questions.where(F.col("page_offset") > DEEP_OFFSET)
    if not far.isEmpty():
        total = F.when(F.col("mode") == "or", F.col("or_total")).otherwise(F.col("and_total"))
        ensure_checkpoint_dir(index.sparkSession)
        within = far.join(question_totals(index, far, doc), "query_id").where(F.col("page_offset") <= total).select(*far.columns).checkpoint()
        deep, parts = best(within, block=RANKED_POSTINGS, whole=True)
        if parts > 1:
            deep = deep_pages(question_hits(index, within, doc).join(within.select("query_id", "page_offset"), "query_id"), doc, size)
        pages = pages.unionByName(deep)
    return for_requests(pages, asked)


def kept_pages(found: DataFrame, doc: str = "song_id", size: int = PAGE_SIZE) -> DataFrame:
    """The requested page of every request from hits (query_id, doc, score, page_offset) that are stored."""
    far = found.where(F.col("page_offset") > DEEP_OFFSET)
    pages = result_pages(found.where(F.col("page_offset") <= DEEP_OFFSET), doc, size)
    return pages if far.isEmpty() else pages.unionByName(deep_pages(far, doc, size))


def search(index: DataFrame, requests: DataFrame, mode: str | None = None,
           doc: str = "song_id", size: int = PAGE_SIZE) -> DataFrame:
    """Answer every request with its page: ``query_id, rank, doc, score, total``."""
    reqs = normalize_requests(requests)
    return answer(index, reqs if mode is None else reqs.withColumn("mode", F.lit(mode)), doc, size)


def term_demand(index: DataFrame, requests_norm: DataFrame, doc: str = "song_id") -> DataFrame:
    """What is searched for: ``term, n_requests, n_songs, n_no_hits`` for each term of answerable requests.

    ``n_songs`` counts documents with the term, ``n_no_hits`` its requests without any hit in their own
    mode. Whether a request has hits mostly follows from its terms' counts. Only requests for all of
    several known terms are matched with the index.
    """
    terms = request_terms(answerable(requests_norm)).select("query_id", "term", "n_terms", "mode", "page_offset")
    asked = terms.select("term").distinct().select("term", F.lit(0).alias("query_id"), F.lit(1).alias("n_terms"), F.lit("or").alias("mode"), F.lit(1).alias("page_offset"))
    songs = term_matches(index, asked, doc).groupBy("token").agg(F.count(F.lit(1)).alias("n_songs")).select(F.col("token").alias("_token"), "n_songs")
    told = terms.join(songs, F.col("term") == F.col("_token"), "left").withColumn("n_songs", F.coalesce("n_songs", F.lit(0)))
    known = F.count_if(F.col("n_songs") > 0)
    any_term = (F.first("mode") == "or") | (F.first("n_terms") == 1)
    facts = told.groupBy("query_id").agg(
        F.when(any_term, known > 0).when(known < F.first("n_terms"), False).alias("has_hits"))  # null: still open
    questions, asked = distinct_questions(requests_norm.join(facts.where("has_hits IS NULL"), "query_id", "left_semi"))
    found = for_requests(question_totals(index, questions, doc).where("and_total > 0").select("query_id"), asked).select(F.col("query_id").alias("_qid"))
    judged = facts.join(found, F.col("query_id") == F.col("_qid"), "left").select("query_id", F.coalesce("has_hits", F.col("_qid").isNotNull()).alias("has_hits"))
    return told.join(judged, "query_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("n_requests"), F.max("n_songs").cast("bigint").alias("n_songs"), F.count_if(~F.col("has_hits")).alias("n_no_hits"))


def page_summary(requests_norm: DataFrame, found: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """``paging_facts`` from the requests' hits."""
    return paging_facts(requests_norm, hit_totals(found), size)


def paging_facts(requests_norm: DataFrame, totals: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Paging facts per answerable request, hits or not, from the totals (query_id, total) of those with hits.

    ``first_row``/``last_row`` are the rows shown (null when the offset is past the end),
    ``prev_offset`` and ``next_offset`` the neighbouring pages when they exist.
    """
    reqs = answerable(requests_norm).select("query_id", "mode", "page_offset")
    j = reqs.join(totals, "query_id", "left").withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))
    off = F.col("page_offset").cast("bigint")
    shown = off <= F.col("total")
    return j.select(
        "query_id", "mode", "page_offset", "total",
        F.when(shown, off).cast("int").alias("first_row"),
        F.when(shown, F.least(off + (size - 1), F.col("total"))).cast("int").alias("last_row"),
        F.when(off > 1, F.greatest(off - size, F.lit(1))).cast("int").alias("prev_offset"),
        F.when(off + size <= F.col("total"), off + size).cast("int").alias("next_offset"),
    )


def hit_counts(requests_norm: DataFrame, index: DataFrame, doc: str = "song_id") -> DataFrame:
    """Per answerable request: songs an OR and an AND search would return (0 if none)."""
    questions, asked = distinct_questions(requests_norm)
    per = question_totals(index, questions, doc)
    reqs = answerable(requests_norm).select("query_id")
    return reqs.join(for_requests(per, asked), "query_id", "left").select(
        "query_id",
        F.coalesce("or_total", F.lit(0)).cast("bigint").alias("or_total"),
        F.coalesce("and_total", F.lit(0)).cast("bigint").alias("and_total"),
    )


def with_links(page: DataFrame, docs: DataFrame, base_url: str, doc: str = "song_id") -> DataFrame:
    """Attach title, artist and full link (base URL + stored path; null path, null link)."""
    d = docs.select(doc, "song_name", "artist_name", "page_link")
    return page.join(d, doc, "left").withColumn("url", F.concat(F.lit(base_url), F.col("page_link")))


# ---------------------------------------------------------------------------
# The legacy search as coded
# ---------------------------------------------------------------------------


def joined_names(*names: str) -> Column:
    """One string for some names, null or not, that sorts as they do, nulls first."""
    plain = lambda c: F.replace(F.replace(F.col(c), F.lit("\1"), F.lit("\1\2")), F.lit("\0"), F.lit("\1\1"))
    return F.concat(*[F.concat(F.coalesce(F.concat(F.lit("\2"), plain(c)), F.lit("")), F.lit("\0")) for c in names])


def split_names(joined: str, *names: str) -> list[Column]:
    """The names that ``joined_names`` put together."""
    whole = lambda part: F.replace(F.replace(F.substring(part, 2, 2**31 - 1), F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))
    parts = F.split(F.col(joined), "\\x00")
    return [F.when(parts[i] != "", whole(parts[i])).alias(c) for i, c in enumerate(names)]


def compat_search(index: DataFrame, requests: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """The legacy search, quirks included, for side-by-side comparison.

    Terms are lowercased whitespace pieces without punctuation trimming. Hits are groups
    of equal ``(song_name, artist_name)``, so songs sharing both merge. AND keeps groups
    whose matched-row count equals the term count. Scores sort descending with nulls
    first, as in the legacy search; ties are broken by title and artist only to
    make pages repeatable. The OR total counts matched index rows, the AND total groups.
    """
    r = requests.select("query_id", "query", "mode", "offset").dropDuplicates(["query_id"])
    r = r.select(
        "query_id",
        F.when(F.upper(F.col("mode")) == "OR", "or").otherwise("and").alias("mode"),
        F.coalesce(F.col("offset"), F.lit(1)).cast("bigint").alias("page_offset"),
        compat_query_terms(F.col("query")).alias("terms"),
    )
    r = r.withColumn("n_terms", F.size("terms")).withColumn("valid", F.col("page_offset") >= 1)
    questions, asked = distinct_questions(r, "mode", "page_offset")
    named = index.withColumn("_names", joined_names("song_name", "artist_name"))

    def postings(terms: DataFrame) -> DataFrame:
        m = term_matches(named, terms, "_names")
        return m.groupBy(*[c for c in m.columns if c != "tfidf"]).agg(F.sum("tfidf").alias("tfidf"), F.count(F.lit(1)).alias("n"))

    def best(some: DataFrame, **dealt) -> DataFrame:
        return blocks.ask(blocks.best, postings, some, "_names", most=F.col("page_offset") + (size - 1), size=size, **dealt)[0]

    found = best(questions.where(F.col("page_offset") <= DEEP_OFFSET))
    far = questions.where(F.col("page_offset") > DEEP_OFFSET)
    if not far.isEmpty():
        ensure_checkpoint_dir(index.sparkSession)
        totals = blocks.ask(blocks.totals, postings, far, "_names")[0].groupBy("query_id").agg(F.sum("any").alias("groups"))
        within = far.join(totals, "query_id").where(F.col("page_offset") <= F.col("groups")).select(*far.columns).checkpoint()
        found = found.unionByName(best(within, block=RANKED_POSTINGS, whole=True))
    counted = found.join(questions.select("query_id", "mode"), "query_id")
    page = best_page(counted, [F.col("score").desc_nulls_first(), F.col("doc")], F.when(F.col("mode") == "or", F.col("rows")).otherwise(F.col("hits")), size)
    page = page.select("*", *split_names("doc", "song_name", "artist_name"))
    return for_requests(page, asked).select(
        "query_id", F.col("rank").cast("int"), "song_name", "artist_name", "score", F.col("total").cast("bigint")
    )
