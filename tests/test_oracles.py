"""Every job with reference SQL is compared with DuckDB over the same tables at sf0.01."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from verso.plans import comments as C
from verso.plans import comments_sql as CS
from verso.plans import lyrics as L
from verso.plans import lyrics_sql as LS

TABLES = ["artist", "song", "song_token", "search_requests", "comments", "submissions", "comment_labels"]

CASES = [
    (L.lyrics_index_build, LS.LYRICS_INDEX_SQL),
    (L.lyrics_search_requests, LS.SEARCH_PAGES_SQL),
    (L.lyrics_search_page_summary, LS.PAGE_SUMMARY_SQL),
    (L.lyrics_search_or, LS.SEARCH_OR_PAGES_SQL),
    (L.lyrics_search_and, LS.SEARCH_AND_PAGES_SQL),
    (L.search_result_links, LS.RESULT_LINKS_SQL),
    (L.search_full_ranking, LS.FULL_RANKING_SQL),
    (L.search_hit_counts, LS.HIT_COUNTS_SQL),
    (L.song_score_sum, LS.SCORE_SUMS_SQL),
    (L.all_terms_songs, LS.ALL_TERMS_SQL),
    (L.search_term_matches, LS.TERM_MATCHES_SQL),
    (L.search_requests_validate, LS.REQUESTS_VALIDATED_SQL),
    (L.request_query_terms, LS.QUERY_TERMS_SQL),
    (L.token_doc_frequency, LS.TOKEN_DOC_FREQUENCY_SQL),
    (L.song_corpus_size, LS.CORPUS_SIZE_SQL),
    (L.tfidf_table_fill, LS.TFIDF_TABLE_SQL),
    (L.index_postings_ordered, LS.POSTINGS_ORDERED_SQL),
    (L.index_drop_report, LS.DROP_REPORT_SQL),
    (L.duplicate_title_groups, LS.DUPLICATE_TITLES_SQL),
    (L.similar_songs, LS.SIMILAR_SONGS_SQL),
    (L.artist_key_check, LS.ARTIST_KEY_SQL),
    (L.song_key_check, LS.SONG_KEY_SQL),
    (L.song_token_key_check, LS.SONG_TOKEN_KEY_SQL),
    (L.song_artist_fk_check, LS.SONG_ARTIST_FK_SQL),
    (L.search_tables_length_check, LS.LENGTH_CHECK_SQL),
    (C.comments_upsert_latest, CS.UPSERT_LATEST_SQL),
    (C.comments_duplicate_ids, CS.DUPLICATE_IDS_SQL),
    (C.label_id_conflicts, CS.LABEL_CONFLICTS_SQL),
    (C.label_value_counts, CS.LABEL_VALUE_COUNTS_SQL),
    (C.comments_with_submission, CS.WITH_SUBMISSION_SQL),
    (C.body_markdown_links, CS.MARKDOWN_LINKS_SQL),
    (C.body_url_removal, CS.URL_REMOVAL_SQL),
    (C.body_normalize, CS.NORMALIZE_SQL),
    (C.comment_trimmed_tokens, CS.TRIMMED_TOKENS_SQL),
    (C.comment_postings_build, CS.POSTINGS_SQL),
    (C.comment_index_build, CS.COMMENT_INDEX_SQL),
    (C.comment_search, CS.COMMENT_SEARCH_SQL),
    (C.comments_schema_validate, CS.SCHEMA_VALIDATE_SQL),
]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, sf001, job, sql, which):
    import os

    data_dir = sf001 if which == "sf001" else os.path.join(os.path.dirname(sf001), "odd")
    got = job(spark, data_dir)
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got.collect(), expected)
