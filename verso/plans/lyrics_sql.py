"""Reference SQL (DuckDB dialect) stating what the lyrics jobs return.

Each constant is a query over views named after the raw tables (artist, song,
song_token, search_requests). The tests run it next to the Spark job and compare.
"""

# Whitespace (Python's str.isspace set) and the search-side term rules, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_TRIM = r"^[[:punct:]]+|[[:punct:]]+$"

INDEX_CTE = """
p AS (SELECT song_id, token, MAX("count") AS tf FROM song_token GROUP BY song_id, token),
df AS (SELECT token, COUNT(*) AS doc_freq FROM p GROUP BY token),
nd AS (SELECT COUNT(DISTINCT song_id) AS n FROM song),
sv AS (SELECT song_id, COUNT(*) AS k FROM (SELECT DISTINCT song_id, artist_id, song_name, page_link FROM song) GROUP BY song_id),
av AS (SELECT artist_id, COUNT(*) AS k FROM (SELECT DISTINCT artist_id, artist_name FROM artist) GROUP BY artist_id),
s1 AS (SELECT DISTINCT s.song_id, s.artist_id, s.song_name, s.page_link FROM song s JOIN sv USING (song_id) WHERE sv.k = 1),
a1 AS (SELECT DISTINCT a.artist_id, a.artist_name FROM artist a JOIN av USING (artist_id) WHERE av.k = 1),
docs AS (SELECT s1.song_id, s1.song_name, a1.artist_name, s1.page_link FROM s1 JOIN a1 ON s1.artist_id = a1.artist_id),
idx AS (SELECT p.token, p.song_id, p.tf, df.doc_freq, docs.song_name, docs.artist_name,
               p.tf * log10(nd.n / df.doc_freq) AS tfidf
        FROM p JOIN df USING (token) JOIN docs USING (song_id) CROSS JOIN nd)
"""

REQUESTS_CTE = f"""
rq0 AS (SELECT query_id, any_value(query) AS query, any_value(mode) AS mode, any_value("offset") AS off
        FROM search_requests GROUP BY query_id),
rq AS (SELECT query_id, CASE WHEN lower(mode) = 'or' THEN 'or' ELSE 'and' END AS mode,
              COALESCE(off, 1) AS page_offset, query FROM rq0),
pieces AS (SELECT query_id, lower(regexp_replace(unnest(regexp_split_to_array(query, '{_WS}')), '{_TRIM}', '', 'g')) AS term
           FROM rq),
terms AS (SELECT DISTINCT query_id, term FROM pieces WHERE term <> ''),
nt AS (SELECT rq.query_id, COUNT(terms.term) AS n_terms FROM rq LEFT JOIN terms USING (query_id) GROUP BY rq.query_id)
"""

SCORES_CTE = """
m AS (SELECT t.query_id, i.song_id, i.token, i.tfidf
      FROM terms t JOIN idx i ON i.token = t.term JOIN rq USING (query_id) WHERE rq.page_offset >= 1),
sc AS (SELECT query_id, song_id, SUM(COALESCE(tfidf, 0)) AS score, COUNT(*) AS n_matched FROM m GROUP BY query_id, song_id),
scx AS (SELECT sc.*, rq.mode, rq.page_offset, nt.n_terms FROM sc JOIN rq USING (query_id) JOIN nt USING (query_id))
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes) + "\n"


def _ranked(hit_filter: str) -> str:
    return f"""
hits AS (SELECT * FROM scx WHERE {hit_filter}),
rk AS (SELECT query_id, song_id, score, page_offset,
              ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, song_id) AS rank,
              COUNT(*) OVER (PARTITION BY query_id) AS total
       FROM hits)
"""


_OWN_MODE = "mode = 'or' OR n_matched = n_terms"
_BASE = _with(INDEX_CTE, REQUESTS_CTE, SCORES_CTE)

LYRICS_INDEX_SQL = _with(INDEX_CTE) + "SELECT token, song_id, tf, doc_freq, song_name, artist_name, tfidf FROM idx"

SEARCH_PAGES_SQL = _with(INDEX_CTE, REQUESTS_CTE, SCORES_CTE, _ranked(_OWN_MODE)) + """
SELECT rk.query_id, rk.rank, rk.song_id, docs.song_name, docs.artist_name, docs.page_link, rk.score, rk.total
FROM rk JOIN docs USING (song_id) WHERE rank BETWEEN page_offset AND page_offset + 19
"""

SEARCH_OR_PAGES_SQL = _with(INDEX_CTE, REQUESTS_CTE, SCORES_CTE, _ranked("TRUE")) + """
SELECT query_id, rank, song_id, score, total FROM rk WHERE rank BETWEEN page_offset AND page_offset + 19
"""

SEARCH_AND_PAGES_SQL = _with(INDEX_CTE, REQUESTS_CTE, SCORES_CTE, _ranked("n_matched = n_terms")) + """
SELECT query_id, rank, song_id, score, total FROM rk WHERE rank BETWEEN page_offset AND page_offset + 19
"""

RESULT_LINKS_SQL = _with(INDEX_CTE, REQUESTS_CTE, SCORES_CTE, _ranked(_OWN_MODE)) + """
SELECT rk.query_id, rk.rank, docs.song_name, docs.artist_name, 'https://lyrics.example.com' || docs.page_link AS url
FROM rk JOIN docs USING (song_id) WHERE rank BETWEEN page_offset AND page_offset + 19
"""

FULL_RANKING_SQL = _with(INDEX_CTE, REQUESTS_CTE, SCORES_CTE, _ranked(_OWN_MODE)) + """
SELECT query_id, rank, song_id, score FROM rk
"""

PAGE_SUMMARY_SQL = _BASE + f""",
tot AS (SELECT query_id, COUNT(*) AS total FROM scx WHERE {_OWN_MODE} GROUP BY query_id),
j AS (SELECT rq.query_id, rq.mode, rq.page_offset, COALESCE(tot.total, 0) AS total
      FROM rq LEFT JOIN tot USING (query_id) WHERE rq.page_offset >= 1)
SELECT query_id, mode, page_offset, total,
       CASE WHEN page_offset <= total THEN page_offset END AS first_row,
       CASE WHEN page_offset <= total THEN least(page_offset + 19, total) END AS last_row,
       CASE WHEN page_offset > 1 THEN greatest(page_offset - 20, 1) END AS prev_offset,
       CASE WHEN page_offset + 20 <= total THEN page_offset + 20 END AS next_offset
FROM j
"""

HIT_COUNTS_SQL = _BASE + """
SELECT rq.query_id, COUNT(scx.song_id) AS or_total,
       COUNT(scx.song_id) FILTER (WHERE scx.n_matched = scx.n_terms) AS and_total
FROM rq LEFT JOIN scx USING (query_id) WHERE rq.page_offset >= 1 GROUP BY rq.query_id
"""

SCORE_SUMS_SQL = _BASE + "SELECT query_id, song_id, score, n_matched FROM scx"

ALL_TERMS_SQL = _BASE + "SELECT query_id, song_id, score FROM scx WHERE n_matched = n_terms"

TERM_MATCHES_SQL = _BASE + "SELECT query_id, song_id, token, tfidf FROM m"

REQUESTS_VALIDATED_SQL = _with(REQUESTS_CTE) + """
SELECT rq.query_id, rq.mode, rq.page_offset, nt.n_terms, rq.page_offset >= 1 AS valid,
       CASE WHEN rq.page_offset < 1 THEN 'bad_offset' END AS reason
FROM rq JOIN nt USING (query_id)
"""

QUERY_TERMS_SQL = _with(REQUESTS_CTE) + "SELECT terms.query_id, terms.term, nt.n_terms FROM terms JOIN nt USING (query_id)"

TOKEN_DOC_FREQUENCY_SQL = "SELECT token, COUNT(DISTINCT song_id) AS doc_freq FROM song_token GROUP BY token"

CORPUS_SIZE_SQL = "SELECT COUNT(DISTINCT song_id) AS n_songs FROM song"

TFIDF_TABLE_SQL = _with(INDEX_CTE) + "SELECT song_id, token, tfidf AS score FROM idx"

POSTINGS_ORDERED_SQL = _with(INDEX_CTE) + """
SELECT ROW_NUMBER() OVER (ORDER BY doc_freq DESC, tf DESC NULLS LAST, token, song_id) AS pos,
       token, song_id, doc_freq, tf, tfidf
FROM idx
"""

DROP_REPORT_SQL = _with(INDEX_CTE) + """,
keys AS (SELECT DISTINCT song_id, token FROM song_token),
st AS (SELECT sv.song_id, sv.k AS sk, s.artist_id, av.k AS ak
       FROM sv LEFT JOIN (SELECT DISTINCT song_id, artist_id FROM song) s USING (song_id)
       LEFT JOIN av ON s.artist_id = av.artist_id),
r AS (SELECT keys.song_id, keys.token,
             CASE WHEN NOT EXISTS (SELECT 1 FROM sv WHERE sv.song_id = keys.song_id) THEN 'no_song'
                  WHEN (SELECT MAX(sk) FROM st WHERE st.song_id = keys.song_id) > 1 THEN 'song_conflict'
                  WHEN (SELECT MAX(artist_id) FROM st WHERE st.song_id = keys.song_id) IS NULL THEN 'null_artist'
                  WHEN (SELECT MAX(ak) FROM st WHERE st.song_id = keys.song_id) IS NULL THEN 'no_artist'
                  WHEN (SELECT MAX(ak) FROM st WHERE st.song_id = keys.song_id) > 1 THEN 'artist_conflict'
             END AS reason
      FROM keys)
SELECT song_id, token, reason FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_TITLES_SQL = """
SELECT song_name, artist_id, COUNT(DISTINCT song_id) AS n_songs, MIN(song_id) AS min_song_id, MAX(song_id) AS max_song_id
FROM song WHERE song_name IS NOT NULL AND artist_id IS NOT NULL
GROUP BY song_name, artist_id HAVING COUNT(DISTINCT song_id) >= 2
"""


def key_check_sql(table: str, keys: list[str], others: list[str]) -> str:
    """Repeated or null primary-key values of ``table``."""
    k = ", ".join(keys)
    null_k = " OR ".join(f"{c} IS NULL" for c in keys)
    cols = ", ".join(keys + others)
    return f"""
WITH r AS (SELECT {cols}, COUNT(*) AS n FROM {table} GROUP BY ALL)
SELECT {k}, SUM(n)::BIGINT AS n_rows, COUNT(*)::BIGINT AS n_distinct,
       CASE WHEN {null_k} THEN 'null_key' WHEN COUNT(*) = 1 THEN 'duplicate' ELSE 'conflict' END AS kind
FROM r GROUP BY {k} HAVING ({null_k}) OR SUM(n) > 1
"""


ARTIST_KEY_SQL = key_check_sql("artist", ["artist_id"], ["artist_name"])
SONG_KEY_SQL = key_check_sql("song", ["song_id"], ["artist_id", "song_name", "page_link"])
SONG_TOKEN_KEY_SQL = key_check_sql("song_token", ["song_id", "token"], ['"count"'])

SONG_ARTIST_FK_SQL = """
SELECT DISTINCT song_id, artist_id FROM song s
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_id = s.artist_id)
"""

LENGTH_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'artist' AS table_name, CAST(artist_id AS VARCHAR) AS row_key, 'artist_name' AS column_name,
         length(artist_name) AS length FROM artist WHERE length(artist_name) > 255
  UNION ALL SELECT 'song', CAST(song_id AS VARCHAR), 'song_name', length(song_name) FROM song WHERE length(song_name) > 255
  UNION ALL SELECT 'song', CAST(song_id AS VARCHAR), 'page_link', length(page_link) FROM song WHERE length(page_link) > 1000
  UNION ALL SELECT 'song_token', CAST(song_id AS VARCHAR) || '|' || token, 'token', length(token)
            FROM song_token WHERE length(token) > 255)
"""

SIMILAR_SONGS_SQL = _with(INDEX_CTE, """
v AS (SELECT song_id, token, tfidf AS w FROM idx WHERE tfidf <> 0),
len AS (SELECT song_id, sqrt(SUM(w * w)) AS l FROM v GROUP BY song_id),
dot AS (SELECT a.song_id, b.song_id AS similar_song_id, SUM(a.w * b.w) AS d
        FROM v a JOIN v b ON a.token = b.token AND a.song_id <> b.song_id GROUP BY ALL),
sim AS (SELECT dot.song_id, similar_song_id, d / (x.l * y.l) AS similarity
        FROM dot JOIN len x ON x.song_id = dot.song_id JOIN len y ON y.song_id = similar_song_id),
near AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY round(similarity, 6) DESC, similar_song_id) AS rank
         FROM sim WHERE round(similarity, 6) > 0)
""") + "SELECT song_id, rank, similar_song_id, similarity FROM near WHERE rank <= 10"
