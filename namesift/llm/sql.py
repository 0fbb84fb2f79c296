"""DuckDB reference queries that the tests use to validate `namesift.llm.queries`."""

_WORDS_CTE = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

_WINDOWS_CTE = """
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER span AS words FROM placed
    WINDOW span AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {k} - 1 FOLLOWING)
    QUALIFY count(*) OVER span = {k}
)"""

BASE_QUALITY_SQL = rf"""{_WORDS_CTE}, {_WINDOWS_CTE.format(k=5)},
twice AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM twice) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM docs
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

EXACT_DUPLICATES_SQL = r"""
WITH docs AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM docs"""

REPEATED_PASSAGES_SQL = f"""{_WORDS_CTE}, {_WINDOWS_CTE.format(k=20)},
later AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), judged AS (
    SELECT *, strlen(html) >= 100 AND page_id > first_id AS revisits FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN first_id END AS refers_to
FROM judged"""
