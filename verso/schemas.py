"""Declared schemas of the raw tables and of the dumps' JSON records."""

from __future__ import annotations

from pyspark.sql import types as T

ARTIST = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("artist_name", T.StringType()),
])

SONG = T.StructType([
    T.StructField("song_id", T.LongType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("song_name", T.StringType()),
    T.StructField("page_link", T.StringType()),
])

SONG_TOKEN = T.StructType([
    T.StructField("song_id", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

# The 17 fields of a comment record, in the order the dump lists them.
COMMENT_FIELDS = [
    "id", "author", "body", "can_gild", "controversiality", "created_utc", "edited",
    "gilded", "is_submitter", "link_id", "parent_id", "permalink", "retrieved_on",
    "score", "stickied", "subreddit", "subreddit_id",
]

COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("can_gild", T.BooleanType()),
    T.StructField("controversiality", T.IntegerType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("edited", T.BooleanType()),
    T.StructField("gilded", T.IntegerType()),
    T.StructField("is_submitter", T.BooleanType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("stickied", T.BooleanType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("over_18", T.BooleanType()),
])

COMMENT_LABELS = T.StructType([
    T.StructField("Input_id", T.StringType()),
    T.StructField("labeldem", T.IntegerType()),
    T.StructField("labelgop", T.IntegerType()),
    T.StructField("labeldjt", T.IntegerType()),
])

TABLES = {
    "artist": ARTIST,
    "song": SONG,
    "song_token": SONG_TOKEN,
    "search_requests": SEARCH_REQUESTS,
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "comment_labels": COMMENT_LABELS,
    "stance_labels": COMMENT_LABELS,
}
