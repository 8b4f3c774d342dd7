"""Lyrics search jobs: build and store the index, then answer the request log.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables as
``<name>.parquet``. Stored tables go under the session's shared folder (see
``verso.session.work_path``), keyed by ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verso.functions.text import query_terms
from verso.operators import index as ix
from verso.operators import search as sr
from verso.operators import validate as va
from verso.operators.similar import most_similar
from verso.operators.spelling import close_spellings
from verso.sources import store
from verso.sources.tables import read_table
from verso.session import work_path

# Bump when the stored index layout or scoring changes, so old stores are not reused.
INDEX_LAYOUT = "index-v4"

# Declared length limits of the search tables, in characters.
ARTIST_LIMITS = {"artist_name": 255}
SONG_LIMITS = {"song_name": 255, "page_link": 1000}
SONG_TOKEN_LIMITS = {"token": 255}

DEFAULT_BASE_URL = "https://lyrics.example.com"


def search_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The typed ``(artist, song, song_token)`` tables of ``data_dir``."""
    return (
        read_table(spark, data_dir, "artist"),
        read_table(spark, data_dir, "song"),
        read_table(spark, data_dir, "song_token"),
    )


def constraint_reports(artist: DataFrame, song: DataFrame, song_token: DataFrame) -> dict[str, DataFrame]:
    """Key, foreign-key and length reports of the three search tables."""
    return {
        "artist_key": va.key_report(artist, ["artist_id"]),
        "song_key": va.key_report(song, ["song_id"]),
        "song_token_key": va.key_report(song_token, ["song_id", "token"]),
        "song_artist_fk": va.foreign_key_report(song, artist, ["song_id"], "artist_id", "artist_id"),
        "length": length_violations(artist, song, song_token),
    }


def length_violations(artist: DataFrame, song: DataFrame, song_token: DataFrame) -> DataFrame:
    """Values over the declared limits of the three search tables."""
    parts = [
        va.length_report(artist, "artist", F.col("artist_id").cast("string"), ARTIST_LIMITS),
        va.length_report(song, "song", F.col("song_id").cast("string"), SONG_LIMITS),
        va.length_report(
            song_token, "song_token",
            F.concat(F.col("song_id").cast("string"), F.lit("|"), F.col("token")), SONG_TOKEN_LIMITS,
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def index_store(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "lyrics", data_dir, INDEX_LAYOUT)


def build_and_store_index(spark: SparkSession, artist: DataFrame, song: DataFrame,
                          song_token: DataFrame, base: str, strict: bool = False) -> str:
    """Validate, build and store the index as a new committed version; return it.

    The version holds ``postings`` (the index, range-partitioned and sorted by token so
    a term lookup skips row groups), ``songs`` (title, artist and link of every indexed
    song), ``quarantine`` (song ids whose rows conflict) and the constraint reports.
    ``strict`` fails the load instead when any key or foreign-key report has a row.
    """
    if strict:
        for name, report in constraint_reports(artist, song, song_token).items():
            if name != "length":
                va.require_empty(report, name)
    status = ix.song_status(song, artist)
    postings = ix.bucketed_for_storage(ix.build_index(song_token, song, artist), "song_id")
    tables = {
        "postings": postings,
        "songs": status.where(F.col("reason").isNull()).select("song_id", "song_name", "artist_name", "page_link"),
        "quarantine": status.where(F.col("reason").isin("song_conflict", "artist_conflict")),
    }
    tables.update({f"report_{k}": v for k, v in constraint_reports(artist, song, song_token).items()})
    return store.write_version(spark, base, tables, partition_by={"postings": [ix.BUCKET]}, lookup_by={"postings": "token"})


def refresh_index(spark: SparkSession, artist: DataFrame, song: DataFrame, song_token: DataFrame,
                  base: str) -> str:
    """Rebuild the index from the current tables as a new version of the store at ``base``.

    Every row is recomputed with the new N and doc_freq; readers switch from the old
    version to the new one only when it is committed, and a stopped refresh leaves the
    old version current.
    """
    return build_and_store_index(spark, artist, song, song_token, base)


def stored_index(spark: SparkSession, data_dir: str, rebuild: bool = False) -> str:
    """The committed index version for ``data_dir``, building one if none exists."""
    base = index_store(spark, data_dir)
    version = None if rebuild else store.current_version(spark, base)
    if version is None:
        version = build_and_store_index(spark, *search_tables(spark, data_dir), base)
    return version


def index_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(stored_index(spark, data_dir) + "/postings")


def index_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(stored_index(spark, data_dir) + "/songs")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


# ---------------------------------------------------------------------------
# Registered jobs
# ---------------------------------------------------------------------------


def lyrics_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from the raw tables, store it as the current version, return it."""
    version = stored_index(spark, data_dir, rebuild=True)
    return spark.read.parquet(version + "/postings").select(*ix.INDEX_COLUMNS)


def lyrics_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered with its 20-row page in its own mode and offset."""
    page = sr.search(index_postings(spark, data_dir), requests(spark, data_dir))
    docs = index_songs(spark, data_dir)
    return page.join(docs, "song_id", "left").select(
        "query_id", "rank", "song_id", "song_name", "artist_name", "page_link", "score", "total"
    )


def postings_of(spark: SparkSession, data_dir: str, terms: list[str | None]) -> DataFrame:
    """The stored index's postings whose token equals one of ``terms`` exactly.

    Only the bucket folders of the terms are read. In these, files are sorted by token and
    carry Bloom filters, so Parquet skips the row groups that cannot hold a term.
    """
    wanted = sorted({t for t in terms if t is not None})
    listed = spark.createDataFrame([(t,) for t in wanted], "t string")
    buckets = [r.b for r in listed.select(ix.token_bucket(F.col("t")).alias("b")).distinct().collect()]
    return index_postings(spark, data_dir).where(F.col(ix.BUCKET).isin(buckets) & F.col("token").isin(wanted))


def search_query(spark: SparkSession, data_dir: str, query: str, mode: str = "and",
                 offset: int = 1, size: int = sr.PAGE_SIZE) -> DataFrame:
    """Answer one query string: its page of ``rank, song_id, song_name, artist_name,
    page_link, score, total``, the interactive form of ``lyrics_search_requests``.

    The query's terms (a handful of strings) are computed by Spark and brought to the driver,
    so the scan can skip what cannot hold them (``postings_of``).
    """
    if offset < 1:
        raise ValueError("offset must be at least 1")
    req = spark.createDataFrame([(0, query, mode, offset)], "query_id bigint, query string, mode string, offset int")
    norm = sr.normalize_requests(req)
    terms = [r.t for r in norm.select(F.explode("terms").alias("t")).collect()]
    index = postings_of(spark, data_dir, terms)
    page = sr.search(index, req, size=size)
    return page.join(index_songs(spark, data_dir), "song_id", "left").select(
        "rank", "song_id", "song_name", "artist_name", "page_link", "score", "total"
    )


def lyrics_search_single(spark: SparkSession, data_dir: str, query: str = "Love, the LOVE!", mode: str = "and",
                         offset: int = 1) -> DataFrame:
    """One ad-hoc search against the stored index, by default a query that tries its term rules."""
    return search_query(spark, data_dir, query, mode, offset)


def index_term_lookup(spark: SparkSession, data_dir: str,
                      terms: tuple[str | None, ...] = ("love", "Love", "rain", "don't", "東京", "zzzz")) -> DataFrame:
    """The index rows of a list of literal terms, which are neither trimmed nor lowercased."""
    return postings_of(spark, data_dir, list(terms)).select(*ix.INDEX_COLUMNS)


def search_term_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched term: how often it is asked for, in how many songs it is, and how often nothing was found."""
    return sr.term_demand(index_postings(spark, data_dir), sr.normalize_requests(requests(spark, data_dir)))


def search_spelling_suggestions(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """For each searched term that no song has, the closest spellings that would find songs.

    Only tokens that a search can reach are suggested: as a query, they give just themselves.
    """
    tokens = index_postings(spark, data_dir).groupBy("token").agg(F.count(F.lit(1)).alias("n_songs"))
    reqs = sr.answerable(sr.normalize_requests(requests(spark, data_dir)))
    unknown = sr.request_terms(reqs).select("term").distinct().join(tokens, F.col("term") == F.col("token"), "left_anti")
    reachable = tokens.where(query_terms("token") == F.array("token"))
    close = close_spellings(unknown, reachable).join(reachable, "token")
    order = Window.partitionBy("term").orderBy("distance", F.desc("n_songs"), "token")
    return close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "term", "rank", F.col("token").alias("suggestion"), "distance", "n_songs")


def answer_and_keep(spark: SparkSession, data_dir: str) -> str:
    """Answer every request with its own page and keep its matches for later pages; return the store version.

    ``pages`` are the answers. ``requests`` holds each request with its terms and ``matches`` the
    postings of all these terms, each once however many requests it matches (see ``kept_matches``).
    ``songs`` has the names of all matched songs, so a later page needs no index and stays
    true to the one that gave the first page.
    """
    index = stored_index(spark, data_dir)
    version = store.new_version(work_path(spark, "lyrics", data_dir, "answers"))
    store.write_tables(version, {"requests": sr.answerable(sr.normalize_requests(requests(spark, data_dir)))})
    asked = spark.read.parquet(version + "/requests")
    terms = sr.request_terms(asked).select("term").distinct()
    matches = sr.term_matches(spark.read.parquet(index + "/postings"), terms)
    store.write_tables(version, {"matches": matches.withColumn(ix.BUCKET, ix.token_bucket(F.col("token")))}, partition_by={"matches": [ix.BUCKET]})
    kept = spark.read.parquet(version + "/matches")
    names = spark.read.parquet(index + "/songs").join(kept.select("song_id").distinct(), "song_id", "left_semi")
    store.write_tables(version, {"pages": sr.answer(kept, asked), "songs": names})
    store.commit(spark, version)
    return version


def kept_matches(spark: SparkSession, version: str) -> DataFrame:
    """The kept matches of every request: ``query_id, song_id, token, tfidf``."""
    parts = sr.dealt_matches(spark.read.parquet(version + "/matches"), spark.read.parquet(version + "/requests"))
    return reduce(DataFrame.unionByName, parts).select("query_id", "song_id", "token", "tfidf")


def next_pages(spark: SparkSession, version: str, size: int = sr.PAGE_SIZE) -> DataFrame:
    """The page after each request's own one, from the matches kept in ``version``."""
    later = spark.read.parquet(version + "/requests").withColumn("page_offset", F.col("page_offset").cast("bigint") + size)
    songs = spark.read.parquet(version + "/songs")
    return sr.answer(spark.read.parquet(version + "/matches"), later, size=size).join(songs, "song_id", "left").select(
        "query_id", "rank", "song_id", "song_name", "artist_name", "score", "total")


def search_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the 'next' link of every answered request leads to."""
    return next_pages(spark, answer_and_keep(spark, data_dir))


def _answerable(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.answerable(sr.normalize_requests(requests(spark, data_dir)))


def lyrics_search_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: total hits, rows shown, previous and next page offsets."""
    reqs = sr.normalize_requests(requests(spark, data_dir))
    both = sr.hit_counts(reqs, index_postings(spark, data_dir)).join(reqs.select("query_id", "mode"), "query_id")
    total = F.when(F.col("mode") == "or", F.col("or_total")).otherwise(F.col("and_total"))
    return sr.paging_facts(reqs, both.select("query_id", total.alias("total")))


def lyrics_search_or(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered in OR mode, whatever mode it asked for."""
    return sr.search(index_postings(spark, data_dir), requests(spark, data_dir), mode="or")


def lyrics_search_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request answered in AND mode, whatever mode it asked for."""
    return sr.search(index_postings(spark, data_dir), requests(spark, data_dir), mode="and")


def lyrics_search_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy search as coded, merged title-and-artist groups included."""
    return sr.compat_search(index_postings(spark, data_dir), requests(spark, data_dir))


def search_result_links(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every result row with its title, artist and full link."""
    page = sr.search(index_postings(spark, data_dir), requests(spark, data_dir))
    return sr.with_links(page, index_songs(spark, data_dir), base_url).select(
        "query_id", "rank", "song_name", "artist_name", "url"
    )


def search_requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request normalised and flagged valid or not (with the reason).

    Valid and invalid requests are stored apart (``valid`` and ``quarantine`` tables of
    one committed version); the flagged list is returned.
    """
    reqs = sr.normalize_requests(requests(spark, data_dir)).select(
        "query_id", "mode", "page_offset", "terms", "n_terms", "valid", "reason"
    )
    version = store.write_version(
        spark, work_path(spark, "lyrics", data_dir, "requests"),
        {"valid": reqs.where(F.col("valid")), "quarantine": reqs.where(~F.col("valid"))},
    )
    stored = spark.read.parquet(version + "/valid").unionByName(spark.read.parquet(version + "/quarantine"))
    return stored.select("query_id", "mode", "page_offset", "n_terms", "valid", "reason")


def request_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's distinct normalised terms."""
    reqs = sr.normalize_requests(requests(spark, data_dir))
    return reqs.select("query_id", F.explode("terms").alias("term"), "n_terms")


def search_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows matching each request's terms, stored for the page and the count."""
    return kept_matches(spark, answer_and_keep(spark, data_dir))


def song_score_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched tfidf summed per request and song, with the number of terms matched."""
    asked = _answerable(spark, data_dir).withColumn("mode", F.lit("or"))
    return sr.question_hits(index_postings(spark, data_dir), asked)


def all_terms_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the songs containing every term."""
    asked = _answerable(spark, data_dir).withColumn("mode", F.lit("and"))
    return sr.question_hits(index_postings(spark, data_dir), asked).select("query_id", "song_id", "score")


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, how many songs OR and AND would return."""
    return sr.hit_counts(sr.normalize_requests(requests(spark, data_dir)), index_postings(spark, data_dir))


def search_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit of every request in its own mode, ranked, without paging."""
    return sr.every_rank(index_postings(spark, data_dir), _answerable(spark, data_dir))


def token_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored token, the number of songs containing it."""
    return ix.doc_frequency(read_table(spark, data_dir, "song_token"))


def song_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus size N: distinct song ids in the song table."""
    return ix.corpus_size(read_table(spark, data_dir, "song"))


def index_postings_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole index numbered in stored order: doc_freq desc, tf desc (nulls last), token, song."""
    idx = index_postings(spark, data_dir).select("token", "song_id", "doc_freq", "tf", "tfidf")
    from verso.operators.rank import global_positions

    order = [F.col("doc_freq").desc(), F.col("tf").desc_nulls_last(), F.col("token").asc(), F.col("song_id").asc()]
    return global_positions(idx, order).select("pos", "token", "song_id", "doc_freq", "tf", "tfidf")


def index_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting key the index leaves out, with the first reason that applies."""
    artist, song, song_token = search_tables(spark, data_dir)
    return ix.drop_report(song_token, song, artist)


def tfidf_table_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and store the narrow score table (song_id, token, score) from the index."""
    scores = ix.score_table(index_postings(spark, data_dir))
    path = store.write_version(spark, work_path(spark, "lyrics", data_dir, "tfidf"), {"tfidf": scores})
    return spark.read.parquet(path + "/tfidf")


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs sharing both title and artist, which the as-coded search merges."""
    song = read_table(spark, data_dir, "song")
    return (
        song.where(F.col("song_name").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("song_name", "artist_id")
        .agg(
            F.count_distinct("song_id").alias("n_songs"),
            F.min("song_id").alias("min_song_id"),
            F.max("song_id").alias("max_song_id"),
        )
        .where(F.col("n_songs") >= 2)
    )


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song, the ten songs whose lyrics are most like its own."""
    found = most_similar(index_postings(spark, data_dir), "song_id")
    return found.select(F.col("doc").alias("song_id"), "rank", F.col("other").alias("similar_song_id"), "similarity")


def artist_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.key_report(read_table(spark, data_dir, "artist"), ["artist_id"])


def song_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.key_report(read_table(spark, data_dir, "song"), ["song_id"])


def song_token_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.key_report(read_table(spark, data_dir, "song_token"), ["song_id", "token"])


def song_artist_fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    artist, song, _ = search_tables(spark, data_dir)
    return va.foreign_key_report(song, artist, ["song_id"], "artist_id", "artist_id")


def search_tables_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_violations(*search_tables(spark, data_dir))


def approx_token_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of songs per stored token, from mergeable distinct-count sketches."""
    from verso.operators import sketches as sk

    return sk.approx_distinct(read_table(spark, data_dir, "song_token"), "token", "song_id", "est_doc_freq")
