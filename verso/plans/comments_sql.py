"""Reference SQL (DuckDB dialect) stating what the comment jobs return.

Each constant is a query over views named after the raw tables (comments, submissions,
comment_labels, search_requests). The tests run it next to the Spark job and compare.
"""

from verso.plans.lyrics_sql import REQUESTS_CTE, _TRIM, _WS

LATEST_CTE = """
latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY retrieved_on DESC, score DESC, body ASC NULLS LAST) AS rn
    FROM comments) WHERE rn = 1)
"""

UPSERT_LATEST_SQL = "WITH " + LATEST_CTE + """
SELECT id, author, body, created_utc, edited, link_id, parent_id, retrieved_on, score, subreddit FROM latest
"""

DUPLICATE_IDS_SQL = """
WITH g AS (SELECT id, COUNT(*) AS n_rows, MIN(retrieved_on) AS fr, MAX(retrieved_on) AS lr,
                  MAX(CASE WHEN body IN ('[deleted]', '[removed]') THEN retrieved_on END) AS ld,
                  MIN(CASE WHEN body IS NULL OR body NOT IN ('[deleted]', '[removed]') THEN retrieved_on END) AS fk
           FROM comments GROUP BY id HAVING COUNT(*) > 1),
v AS (SELECT id, COUNT(*) AS n_versions FROM (SELECT DISTINCT * FROM comments) GROUP BY id)
SELECT g.id, g.n_rows, v.n_versions, g.fr AS first_retrieved, g.lr AS last_retrieved,
       COALESCE(g.ld > g.fk, FALSE) AS deleted_later
FROM g JOIN v USING (id)
"""

LABEL_CONFLICTS_SQL = """
SELECT Input_id, COUNT(*) AS n_rows, COUNT(DISTINCT (labeldem, labelgop, labeldjt)) = 1 AS agree
FROM comment_labels GROUP BY Input_id HAVING COUNT(*) > 1
"""

LABEL_VALUE_COUNTS_SQL = """
WITH l AS (SELECT Input_id, 'labeldem' AS label_name, labeldem AS label_value FROM comment_labels
           UNION ALL SELECT Input_id, 'labelgop', labelgop FROM comment_labels
           UNION ALL SELECT Input_id, 'labeldjt', labeldjt FROM comment_labels)
SELECT label_name, label_value, COUNT(*) AS n_rows, COUNT(DISTINCT Input_id) AS n_ids FROM l GROUP BY ALL
"""

WITH_SUBMISSION_SQL = "WITH " + LATEST_CTE + """,
subs AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY retrieved_on DESC, score DESC) AS rn FROM submissions)
    WHERE rn = 1)
SELECT latest.id, latest.link_id, subs.title, subs.author AS submission_author, subs.score AS submission_score
FROM latest LEFT JOIN subs ON latest.link_id = 't3_' || subs.id
"""

MARKDOWN_LINKS_SQL = r"""
SELECT id, retrieved_on, regexp_replace(body, '\[([^\]]*)\]\([^)]*\)', '\1', 'g') AS text FROM comments
"""

URL_REMOVAL_SQL = f"""
SELECT id, retrieved_on, regexp_replace(body, 'https?://[^{_WS[1:-2]},;!()]*', '', 'g') AS text FROM comments
"""

NORMALIZE_SQL = f"""
SELECT id, retrieved_on,
       trim(regexp_replace(translate(lower(body), '#$%&*+<=>@\\^_`{{|}}~', ''), '{_WS}', ' ', 'g'), ' ') AS text
FROM comments
"""

_PIECES = f"list_filter(list_transform(regexp_split_to_array(body, '{_WS}'), lambda x: regexp_replace(x, '{_TRIM}', '', 'g')), lambda x: x <> '')"

TRIMMED_TOKENS_SQL = "WITH " + LATEST_CTE + f""",
t AS (SELECT id, {_PIECES} AS arr FROM latest)
SELECT id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos, unnest(arr) AS token FROM t
"""

POSTINGS_SQL = "WITH " + LATEST_CTE + f""",
t AS (SELECT id, unnest({_PIECES.replace("(body,", "(lower(body),")}) AS token FROM latest)
SELECT id, token, COUNT(*)::INTEGER AS count FROM t GROUP BY id, token
"""

COMMENT_INDEX_CTE = "WITH " + LATEST_CTE + f""",
t AS (SELECT id, unnest({_PIECES.replace("(body,", "(lower(body),")}) AS token FROM latest),
p AS (SELECT id, token, COUNT(*) AS tf FROM t GROUP BY id, token),
df AS (SELECT token, COUNT(*) AS doc_freq FROM p GROUP BY token),
nd AS (SELECT COUNT(*) AS n FROM latest),
idx AS (SELECT p.token, p.id, p.tf, df.doc_freq, latest.subreddit, latest.link_id, p.tf * log10(nd.n / df.doc_freq) AS tfidf
        FROM p JOIN df USING (token) JOIN latest USING (id) CROSS JOIN nd)
"""

COMMENT_INDEX_SQL = COMMENT_INDEX_CTE + "SELECT token, id, tf, doc_freq, subreddit, link_id, tfidf FROM idx"

COMMENT_SEARCH_SQL = COMMENT_INDEX_CTE + "," + REQUESTS_CTE.strip() + """,
m AS (SELECT t.query_id, i.id, i.tfidf FROM terms t JOIN idx i ON i.token = t.term JOIN rq USING (query_id)
      WHERE rq.page_offset >= 1),
sc AS (SELECT query_id, id, SUM(COALESCE(tfidf, 0)) AS score, COUNT(*) AS n_matched FROM m GROUP BY query_id, id),
hits AS (SELECT sc.*, rq.page_offset FROM sc JOIN rq USING (query_id) JOIN nt USING (query_id)
         WHERE rq.mode = 'or' OR sc.n_matched = nt.n_terms),
rk AS (SELECT query_id, id, score, page_offset,
              ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank,
              COUNT(*) OVER (PARTITION BY query_id) AS total FROM hits)
SELECT rk.query_id, rk.rank, rk.id, latest.subreddit, rk.score, rk.total
FROM rk JOIN latest USING (id) WHERE rank BETWEEN page_offset AND page_offset + 19
"""

SCHEMA_VALIDATE_SQL = """
WITH f AS (SELECT id, retrieved_on, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END, CASE WHEN author IS NULL THEN 'author' END,
    CASE WHEN body IS NULL THEN 'body' END, CASE WHEN can_gild IS NULL THEN 'can_gild' END,
    CASE WHEN controversiality IS NULL THEN 'controversiality' END, CASE WHEN created_utc IS NULL THEN 'created_utc' END,
    CASE WHEN edited IS NULL THEN 'edited' END, CASE WHEN gilded IS NULL THEN 'gilded' END,
    CASE WHEN is_submitter IS NULL THEN 'is_submitter' END, CASE WHEN link_id IS NULL THEN 'link_id' END,
    CASE WHEN parent_id IS NULL THEN 'parent_id' END, CASE WHEN permalink IS NULL THEN 'permalink' END,
    CASE WHEN retrieved_on IS NULL THEN 'retrieved_on' END, CASE WHEN score IS NULL THEN 'score' END,
    CASE WHEN stickied IS NULL THEN 'stickied' END, CASE WHEN subreddit IS NULL THEN 'subreddit' END,
    CASE WHEN subreddit_id IS NULL THEN 'subreddit_id' END) AS missing_fields FROM comments)
SELECT * FROM f WHERE missing_fields <> ''
"""
