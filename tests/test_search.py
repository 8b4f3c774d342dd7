"""Index and search on a small hand-traced catalogue, in both modes, plus paging laws."""

import pytest
from pyspark.sql import functions as F

from verso.operators import index as ix
from verso.operators import search as sr

# A made-up catalogue with traced scores: shared titles, a null artist, an orphan posting.
ARTISTS = [(1, "Ash"), (2, "Birch"), (3, "Cedar")]
SONGS = [
    (1, 1, "Rain", "/a/1"),
    (2, 1, "Sun", "/a/2"),
    (3, 2, "Echo", "/b/3"),
    (4, 2, "Echo", "/b/4"),
    (5, None, "Stray", "/x/5"),
    (6, 2, "Hush", "/b/6"),
]
POSTINGS = [
    (1, "rain", 3), (1, "sun", 1), (2, "sun", 4), (2, "don't", 1), (3, "rain", 1), (3, "echo", 2),
    (4, "sun", 2), (4, "echo", 1), (5, "rain", 2), (99, "sun", 1),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    a = spark.createDataFrame(ARTISTS, "artist_id bigint, artist_name string")
    s = spark.createDataFrame(SONGS, "song_id bigint, artist_id bigint, song_name string, page_link string")
    t = spark.createDataFrame(POSTINGS, "song_id bigint, token string, count int")
    idx = ix.build_index(t, s, a).cache()
    return a, s, t, idx


def _requests(spark, rows):
    return spark.createDataFrame(rows, "query_id bigint, query string, mode string, offset int")


def test_index_shape(catalogue):
    a, s, t, idx = catalogue
    rows = idx.collect()
    assert len(rows) == 8
    freq = {r.token: r.doc_freq for r in rows}
    assert freq == {"rain": 3, "sun": 4, "echo": 2, "don't": 1}
    assert {r.song_id for r in rows} == {1, 2, 3, 4}
    reasons = {(r.song_id, r.token): r.reason for r in ix.drop_report(t, s, a).collect()}
    assert reasons == {(5, "rain"): "null_artist", (99, "sun"): "no_song"}


CASES = [
    # query, mode, [(song_id, score)], total
    ("rain sun", "or", [(1, 1.079181), (2, 0.704365), (4, 0.352183), (3, 0.301030)], 4),
    ("rain sun", "and", [(1, 1.079181)], 1),
    ("echo", "and", [(3, 0.954243), (4, 0.477121)], 2),
    ("Rain rain", "and", [(1, 0.903090), (3, 0.301030)], 2),
    ("rain!", "or", [(1, 0.903090), (3, 0.301030)], 2),
    ("don't", "or", [(2, 0.778151)], 1),
    ("rain zzz", "and", [], 0),
]


def test_default_mode_cases(spark, catalogue):
    idx = catalogue[3]
    req = _requests(spark, [(i, q, m, 1) for i, (q, m, _, _) in enumerate(CASES)])
    got = {}
    for r in sr.search(idx, req).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.song_id, round(r.score, 6), r.total))
    for i, (_, _, hits, total) in enumerate(CASES):
        rows = sorted(got.get(i, []))
        assert [(sid, sc) for _, sid, sc, _ in rows] == hits
        assert all(t == total for *_, t in rows)
        assert [rk for rk, *_ in rows] == list(range(1, len(hits) + 1))


COMPAT = [
    ("rain sun", "or", [("Rain", 1.079181), ("Sun", 0.704365), ("Echo", 0.653213)], 5),
    ("rain sun", "and", [("Rain", 1.079181), ("Echo", 0.653213)], 2),
    ("echo", "and", [], 0),
    ("Rain rain", "and", [("Rain", 0.903090), ("Echo", 0.301030)], 2),
    ("rain!", "or", [], 0),
    ("don't", "or", [("Sun", 0.778151)], 1),
    ("rain zzz", "and", [], 0),
]


def test_compat_mode_cases(spark, catalogue):
    idx = catalogue[3]
    req = _requests(spark, [(i, q, m, 1) for i, (q, m, _, _) in enumerate(COMPAT)])
    got = {}
    for r in sr.compat_search(idx, req).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.song_name, round(r.score, 6), r.total))
    for i, (_, _, hits, total) in enumerate(COMPAT):
        rows = sorted(got.get(i, []))
        assert [(n, sc) for _, n, sc, _ in rows] == hits
        assert all(t == total for *_, t in rows)


def test_modes_offsets_and_summary(spark, catalogue):
    idx = catalogue[3]
    req = _requests(spark, [
        (1, "rain sun", " or", 1),     # padded mode means AND
        (2, "rain sun", "OR", None),   # null offset means 1
        (3, "rain sun", "or", 0),      # bad offset: unanswerable
        (4, "rain sun", "or", 3),      # second row onwards
        (5, None, "or", 1),            # no terms
        (2, "rain sun", "OR", None),   # the same request logged twice
    ])
    norm = {r.query_id: r for r in sr.normalize_requests(req).collect()}
    assert norm[1].mode == "and" and norm[2].mode == "or" and norm[2].page_offset == 1
    assert not norm[3].valid and norm[3].reason == "bad_offset" and norm[5].n_terms == 0
    pages = {}
    for r in sr.search(idx, req).collect():
        pages.setdefault(r.query_id, []).append(r.rank)
    assert sorted(pages) == [1, 2, 4]
    assert sorted(pages[4]) == [3, 4] and sorted(pages[2]) == [1, 2, 3, 4]
    scores = sr.score_sums(sr.term_matches(idx, sr.request_terms(sr.answerable(sr.normalize_requests(req)))))
    summary = {r.query_id: r for r in sr.page_summary(sr.normalize_requests(req), sr.hits(scores)).collect()}
    assert sorted(summary) == [1, 2, 4, 5]
    s4 = summary[4]
    assert (s4.total, s4.first_row, s4.last_row, s4.prev_offset, s4.next_offset) == (4, 3, 4, 1, None)
    s5 = summary[5]
    assert (s5.total, s5.first_row, s5.last_row) == (0, None, None)


@pytest.mark.parametrize("n_hits", [0, 1, 20, 21, 41])
def test_paging_totals(spark, n_hits):
    # Made-up catalogue: n_hits songs share one token, scores tie in pairs.
    a = spark.createDataFrame([(1, "A")], "artist_id bigint, artist_name string")
    s = spark.createDataFrame([(i, 1, f"s{i}", f"/s/{i}") for i in range(1, 60)],
                              "song_id bigint, artist_id bigint, song_name string, page_link string")
    t = spark.createDataFrame([(i, "x", 1 + i // 2) for i in range(1, n_hits + 1)] + [(59, "y", 1)],
                              "song_id bigint, token string, count int")
    idx = ix.build_index(t, s, a)
    offsets = [1, 21, 41, 61]
    req = _requests(spark, [(o, "x", "or", o) for o in offsets])
    full = sr.full_ranking(sr.hits(sr.score_sums(sr.term_matches(
        idx, sr.request_terms(sr.answerable(sr.normalize_requests(req))))))).where(F.col("query_id") == 1)
    order = [r.song_id for r in sorted(full.collect(), key=lambda r: r.rank)]
    assert len(order) == n_hits
    scores = {r.song_id: r.score for r in full.collect()}
    assert all(round(scores[x], 6) > round(scores[y], 6) or (round(scores[x], 6) == round(scores[y], 6) and x < y)
               for x, y in zip(order, order[1:]))
    got = {}
    for r in sr.search(idx, req).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.song_id, r.total))
    for o in offsets:
        rows = sorted(got.get(o, []))
        assert [sid for _, sid, _ in rows] == order[o - 1:o + 19]
        assert all(t == n_hits for *_, t in rows)


def test_and_hits_are_or_hits_and_order_free(spark, sf001):
    from verso.plans import lyrics

    idx = lyrics.index_postings(spark, sf001)
    req = spark.createDataFrame([(1, "love you the", "and", 1), (2, "THE you love love", "or", 1)],
                                "query_id bigint, query string, mode string, offset int")
    scores = sr.score_sums(sr.term_matches(idx, sr.request_terms(sr.answerable(sr.normalize_requests(req)))))
    and_hits = {(r.song_id, round(r.score, 6)) for r in sr.hits(scores, "and").where("query_id = 1").collect()}
    or_hits = {(r.song_id, round(r.score, 6)) for r in sr.hits(scores, "or").where("query_id = 2").collect()}
    assert and_hits and and_hits <= or_hits


def test_strict_load_fails_on_key_violations(spark, catalogue, tmp_path):
    from verso.operators.validate import ConstraintViolation
    from verso.plans import lyrics

    a, s, t, _ = catalogue
    lyrics.build_and_store_index(spark, a, s, t, str(tmp_path / "ok"), strict=True)
    dup = s.unionByName(s.where("song_id = 1").withColumn("song_name", F.lit("Other")))
    with pytest.raises(ConstraintViolation):
        lyrics.build_and_store_index(spark, a, dup, t, str(tmp_path / "bad"), strict=True)
