"""Reference SQL for DuckDB over the raw tables (each registered as a view under its
name), stating what some of the jobs return. Only results that are exact in both
engines (integers, strings, plain divisions) have a statement here; the tests compare
each job with its statement.
"""

# The latest successful fetch per book, decoded when it is valid UTF-8 (NULL text
# otherwise), with one leading byte-order mark removed.
_LATEST_BODIES = r"""
WITH ok AS (
    SELECT DISTINCT fetch_id, book_id, fetched_at, content
    FROM book_fetches WHERE http_status = 200 AND content IS NOT NULL
), latest AS (
    SELECT * FROM ok
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), decoded AS (
    SELECT book_id, fetch_id, TRY(decode(content)) AS raw_text FROM latest
)
SELECT book_id, fetch_id,
       CASE WHEN starts_with(raw_text, chr(65279)) THEN substr(raw_text, 2) ELSE raw_text END
       AS text
FROM decoded
"""

CORPUS_DOCUMENTS = f"""
SELECT book_id AS doc_id, fetch_id, text FROM ({_LATEST_BODIES}) WHERE text IS NOT NULL
"""

_LINES = f"""
WITH docs AS ({CORPUS_DOCUMENTS}),
parts AS (SELECT doc_id, string_split_regex(text, '\\r\\n|\\r|\\n') AS p FROM docs),
trimmed AS (
    SELECT doc_id, CASE WHEN p[len(p)] = '' THEN list_slice(p, 1, len(p) - 1) ELSE p END AS p
    FROM parts
)
SELECT doc_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS line_no, unnest(p) AS line
FROM trimmed
"""

DOCUMENT_LINES = f"SELECT doc_id, line_no, line FROM ({_LINES})"

FETCH_ENCODING = r"""
SELECT fetch_id, any_value(book_id) AS book_id,
       any_value(TRY(decode(content)) IS NOT NULL) AS valid,
       any_value(starts_with(hex(content), 'EFBBBF')) AS has_bom,
       any_value(regexp_matches(hex(content), '^(?:..)*?0D0A')) AS has_crlf,
       any_value(CAST(octet_length(content) AS BIGINT)) AS n_bytes
FROM book_fetches WHERE content IS NOT NULL GROUP BY fetch_id
"""

FETCH_REJECTS = r"""
WITH f AS (SELECT DISTINCT * FROM book_fetches),
judged AS (
    SELECT fetch_id, book_id, http_status,
           CASE WHEN http_status <> 200 THEN 'failed'
                WHEN content IS NULL THEN 'missing'
                WHEN octet_length(content) = 0
                  OR (octet_length(content) = 3 AND hex(content) = 'EFBBBF') THEN 'empty'
                WHEN TRY(decode(content)) IS NULL THEN 'invalid_utf8' END AS reason,
           CAST(octet_length(content) AS BIGINT) AS n_bytes
    FROM f
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

ASCII_TOKENS = f"""
SELECT doc_id, line_no, unnest(regexp_extract_all(lower(line), '[a-z]+')) AS term
FROM ({_LINES})
"""

DOCUMENT_LENGTHS = f"""
SELECT doc_id, CAST(len(regexp_extract_all(lower(text), '[a-z]+')) AS BIGINT) AS doc_len
FROM ({CORPUS_DOCUMENTS})
"""

CORPUS_WORDS = f"SELECT DISTINCT term FROM ({ASCII_TOKENS})"

WORDLIST_WORDS = r"""
SELECT DISTINCT unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}\p{Nd}_]+')) AS term
FROM lexicon_lines WHERE line IS NOT NULL
"""

TERM_FREQUENCIES = f"""
WITH t AS ({ASCII_TOKENS}),
counts AS (SELECT term, doc_id, count(*) AS n FROM t GROUP BY term, doc_id),
lengths AS (SELECT doc_id, count(*) AS doc_len FROM t GROUP BY doc_id)
SELECT term, doc_id, CAST(n AS BIGINT) AS n, CAST(doc_len AS BIGINT) AS doc_len,
       CAST(n AS DOUBLE) / doc_len AS tf
FROM counts JOIN lengths USING (doc_id)
"""

LINE_POSTINGS = f"""
SELECT term, doc_id, list_sort(list(line_no)) AS line_nos, min(line_no) AS first_line
FROM ({ASCII_TOKENS}) GROUP BY term, doc_id
"""

INVERTED_INDEX = f"""
SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids,
       CAST(count(DISTINCT doc_id) AS BIGINT) AS df
FROM ({ASCII_TOKENS}) GROUP BY term
"""

# Unicode white space (the White_Space property) trimmed from both ends.
_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

NORMALIZED_QUERIES = f"""
WITH q AS (
    SELECT query_id, any_value(query) AS query FROM search_log GROUP BY query_id
), t AS (
    SELECT query_id, lower(regexp_replace(query, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS term
    FROM q
)
SELECT query_id, term, coalesce(length(term) BETWEEN 1 AND 200, false) AS valid FROM t
"""

QUERY_TERM_COUNTS = f"""
WITH q AS (
    SELECT query_id, any_value(session_id) AS session_id,
           any_value(submitted_at) AS submitted_at FROM search_log GROUP BY query_id
)
SELECT n.term, CAST(count(*) AS BIGINT) AS n_queries,
       CAST(count(DISTINCT q.session_id) AS BIGINT) AS n_sessions,
       min(q.submitted_at) AS first_at, max(q.submitted_at) AS last_at
FROM ({NORMALIZED_QUERIES}) n JOIN q USING (query_id)
WHERE n.valid GROUP BY n.term
"""
