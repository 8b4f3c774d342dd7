"""Phrase search and spelling suggestions against plain versions."""

import random
import string

from pyspark.sql import functions as F

from verso.operators import search as sr
from verso.operators.spelling import close_spellings
from verso.plans import comments, lyrics
from verso.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_close_spellings_match_all_pairs(spark):
    r = random.Random(6)
    word = lambda n: "".join(r.choices("abé京", k=n))
    tokens = {word(r.randint(0, 9)) for _ in range(150)} | {"love", "x" * 300}
    terms = {word(r.randint(0, 9)) for _ in range(60)} | {"lvoe", "loove", "x" * 299 + "y", "ab"}
    frame = lambda values, name: spark.createDataFrame([(v,) for v in [*values, None]], f"{name} string")
    got = sorted(map(tuple, close_spellings(frame(terms, "term"), frame(tokens, "token")).collect()))
    assert got == sorted((a, b, distance(a, b)) for a in terms for b in tokens if 1 <= distance(a, b) <= 2)


def test_suggestions_find_songs(spark, sf001):
    found = lyrics.search_spelling_suggestions(spark, sf001).collect()
    tokens = {r.token: r.n for r in lyrics.index_postings(spark, sf001).groupBy("token").agg(F.count("*").alias("n")).collect()}
    reach = {t for t in tokens if t == t.lower() and t.strip(string.punctuation) == t and t and len(t.split()) == 1}
    unknown = {r.term for r in sr.request_terms(sr.answerable(sr.normalize_requests(lyrics.requests(spark, sf001)))).collect()} - set(tokens)
    want = []
    for term in unknown:
        near = sorted((distance(term, t), -tokens[t], t) for t in reach if abs(len(t) - len(term)) <= 2 and distance(term, t) <= 2)
        want += [(term, i + 1, t, d, -n) for i, (d, n, t) in enumerate(near[:5])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_phrase_pages_match_a_scan(spark, sf0001):
    texts = {}
    for r in comments.comment_trimmed_tokens(spark, sf0001).orderBy("id", "pos").collect():
        texts.setdefault(r.id, []).append(r.token.lower())
    want = []
    for r in read_table(spark, sf0001, "search_requests").dropDuplicates(["query_id"]).collect():
        phrase = [w for w in (x.strip(string.punctuation).lower() for x in (r.query or "").split()) if w]
        start = 1 if r.offset is None else r.offset
        places = lambda w: sum(w[i: i + len(phrase)] == phrase for i in range(len(w)))
        hits = sorted((-places(w), i) for i, w in texts.items() if phrase and places(w))
        want += [(r.query_id, k + 1, i, -n, len(hits)) for k, (n, i) in enumerate(hits) if start >= 1 and start <= k + 1 < start + 20]
    assert sorted(map(tuple, comments.comment_phrase_search(spark, sf0001).collect())) == sorted(want) and want
