"""The scored, denormalised TF-IDF index and the jobs around it.

Scoring: ``tfidf = tf * log10(N / doc_freq)`` with the raw term count as ``tf``. ``N``
counts every distinct document id (documents with no postings or no artist included) and
``doc_freq`` counts distinct documents per token before any join, so postings that are
later dropped still count. Tokens compare exactly as stored.

Plan shape (``build_index``): postings are shuffled once by document id; de-duplication
and the join to the document dimension reuse that partitioning. ``doc_freq`` is a
map-side-combined count per token, joined back by token. The most frequent tokens' counts are
broadcast and their postings dealt over all tasks (``join_spread``), so a token that stands in
most documents is no burden for one task. ``N`` is a one-row scalar attached by a broadcast
cross join, never pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verso.operators.join import join_spread

INDEX_COLUMNS = ["token", "song_id", "tf", "doc_freq", "song_name", "artist_name", "tfidf"]

# Stored indexes are partitioned by a hash bucket of the token, so a search reads only the
# buckets its terms fall in (dynamic partition pruning on the join, static for one query).
TOKEN_BUCKETS = 16
BUCKET = "token_bucket"


def token_bucket(token: F.Column, buckets: int = TOKEN_BUCKETS) -> F.Column:
    """The storage bucket of a token (stable across runs: a fixed-seed hash)."""
    return F.pmod(F.xxhash64(token), F.lit(buckets)).cast("int")


def bucketed_for_storage(index: DataFrame, doc: str) -> DataFrame:
    """Add the token bucket and lay the index out for writing with ``partitionBy(BUCKET)``.

    Rows are range-partitioned on ``(bucket, token, doc)`` and sorted, so each task writes
    a contiguous slice into few bucket folders, a hot token spans several tasks, and row
    groups inside a bucket are ordered by token.
    """
    keys = [BUCKET, "token", doc]
    return (
        index.withColumn(BUCKET, token_bucket(F.col("token")))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )


def dedupe_postings(postings: DataFrame, doc: str = "song_id", term: str = "token",
                    count: str = "count", tf: str = "tf") -> DataFrame:
    """One row per ``(doc, term)``: ``tf`` is the largest non-null count (null if none).

    Exact repeats count once; a key repeated with different counts keeps the largest.
    """
    return postings.groupBy(doc, term).agg(F.max(count).alias(tf))


def doc_frequency(postings: DataFrame, doc: str = "song_id", term: str = "token") -> DataFrame:
    """``(term, doc_freq)``: distinct documents per token, repeats counted once.

    Distinct counting is planned as a two-level aggregation with partial aggregation on
    both levels, so a token present in most documents is combined map-side.
    """
    return postings.groupBy(term).agg(F.count_distinct(doc).cast("bigint").alias("doc_freq"))


def corpus_size(docs: DataFrame, doc: str = "song_id", name: str = "n_songs") -> DataFrame:
    """One row: the number of distinct document ids."""
    return docs.agg(F.count_distinct(doc).cast("bigint").alias(name))


def single_version(df: DataFrame, key: str) -> DataFrame:
    """Per distinct ``key``: its values and whether all its rows agree.

    Returns ``key``, ``_consistent`` and the other columns (taken from the smallest row).
    One aggregation of min and max over a struct of the other columns: equal repeats
    collapse map-side and a conflict shows as ``min != max`` (nulls compare equal).
    """
    others = [c for c in df.columns if c != key]
    row = F.struct(*others)
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(
        key,
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("_consistent"),
        *[F.col(f"_lo.{c}").alias(c) for c in others],
    )


def song_status(song: DataFrame, artist: DataFrame) -> DataFrame:
    """One row per distinct song id with its title, link, artist name and ``reason``.

    ``reason`` is null for a song whose postings enter the index, else the first that
    applies of song_conflict, null_artist, no_artist, artist_conflict.
    """
    s = single_version(song.select("song_id", "artist_id", "song_name", "page_link"), "song_id")
    s = s.withColumnRenamed("_consistent", "_song_ok")
    a = single_version(artist.select("artist_id", "artist_name"), "artist_id")
    a = a.select(F.col("artist_id").alias("_aid"), F.col("_consistent").alias("_artist_ok"), "artist_name")
    j = s.join(a, F.col("artist_id") == F.col("_aid"), "left")
    reason = (
        F.when(~F.col("_song_ok"), "song_conflict")
        .when(F.col("artist_id").isNull(), "null_artist")
        .when(F.col("_aid").isNull(), "no_artist")
        .when(~F.col("_artist_ok"), "artist_conflict")
    )
    return j.select("song_id", "artist_id", "song_name", "page_link", "artist_name", reason.alias("reason"))


def indexable_songs(song: DataFrame, artist: DataFrame) -> DataFrame:
    """Songs whose postings enter the index: ``song_id, song_name, artist_name, page_link``."""
    return song_status(song, artist).where(F.col("reason").isNull()).select(
        "song_id", "song_name", "artist_name", "page_link"
    )


def tfidf(tf: F.Column, n_docs: F.Column, doc_freq: F.Column) -> F.Column:
    """``tf * log10(N / doc_freq)``; ``/`` on integers is floating-point division."""
    return tf * F.log10(n_docs / doc_freq)


def build_index(song_token: DataFrame, song: DataFrame, artist: DataFrame,
                keep_page_link: bool = False) -> DataFrame:
    """The denormalised index: one row per surviving posting ``(song_id, token)``.

    Columns: token, song_id, tf, doc_freq, song_name, artist_name, tfidf (plus
    page_link when ``keep_page_link``).
    """
    postings = dedupe_postings(song_token.select("song_id", "token", "count").repartition("song_id"))
    freq = postings.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"))
    n_docs = corpus_size(song, name="_n_docs")
    docs = indexable_songs(song, artist)
    extra = ["page_link"] if keep_page_link else []
    return (
        join_spread(postings.join(docs, "song_id"), freq, ["token"], "doc_freq", ["song_id"])
        .crossJoin(F.broadcast(n_docs))
        .select(
            "token", "song_id", "tf", "doc_freq", "song_name", "artist_name",
            tfidf(F.col("tf"), F.col("_n_docs"), F.col("doc_freq")).alias("tfidf"),
            *extra,
        )
    )


def drop_report(song_token: DataFrame, song: DataFrame, artist: DataFrame) -> DataFrame:
    """Every distinct posting key left out of the index, with the first reason that applies."""
    keys = song_token.select("song_id", "token").distinct()
    status = song_status(song, artist).select(F.col("song_id").alias("_sid"), "reason")
    return (
        keys.join(status, F.col("song_id") == F.col("_sid"), "left")
        .select("song_id", "token", F.when(F.col("_sid").isNull(), "no_song").otherwise(F.col("reason")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def score_table(index: DataFrame) -> DataFrame:
    """The narrow score table ``(song_id, token, score)`` of an index."""
    return index.select("song_id", "token", F.col("tfidf").alias("score"))


def count_postings(docs: DataFrame, doc: str, text: str, attrs: list[str] | None = None) -> DataFrame:
    """Counted postings ``(doc, *attrs, token, count)`` from raw text.

    The search-side tokenizer: lowercase, split on whitespace, trim ASCII punctuation at
    both ends, drop empty pieces. Null and empty texts give no rows. ``attrs`` are
    per-document columns carried through (they depend on ``doc`` only), so the index
    needs no join back to the documents.
    """
    from verso.functions.text import trimmed_pieces

    attrs = attrs or []
    pieces = docs.select(doc, *attrs, F.explode(trimmed_pieces(F.lower(F.col(text)))).alias("token"))
    return pieces.groupBy(doc, *attrs, "token").agg(F.count(F.lit(1)).cast("int").alias("count"))


def index_from_postings(postings: DataFrame, n_docs: DataFrame, doc: str, attrs: list[str]) -> DataFrame:
    """An index from counted postings that carry their document attributes.

    ``postings`` is ``(doc, *attrs, token, count)`` with one row per ``(doc, token)``;
    ``n_docs`` is a one-row ``_n_docs`` scalar. Returns ``token, doc, tf, doc_freq,
    *attrs, tfidf``.
    """
    freq = postings.groupBy("token").agg(F.count(F.lit(1)).cast("bigint").alias("doc_freq"))
    return scored_postings(postings.withColumnRenamed("count", "tf"), freq, n_docs, doc, attrs)


def scored_postings(postings: DataFrame, freq: DataFrame, n_docs: DataFrame, doc: str, attrs: list[str]) -> DataFrame:
    """Postings (doc, *attrs, token, tf) with each token's ``doc_freq`` and their ``tfidf``."""
    return (
        join_spread(postings.select(doc, *attrs, "token", "tf"), freq, ["token"], "doc_freq", [doc])
        .crossJoin(F.broadcast(n_docs))
        .select("token", doc, "tf", "doc_freq", *attrs, tfidf(F.col("tf"), F.col("_n_docs"), F.col("doc_freq")).alias("tfidf"))
    )
