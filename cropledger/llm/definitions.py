"""DuckDB reference queries that define results over the corpus tables. Not designed to scale."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT DISTINCT page_id, coalesce(url, '') AS url, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT page_id, html, sha1(html) AS hex,
        row_number() OVER alike = 1 AS is_response, first(page_id) OVER alike AS response_id
    FROM payloads
    WINDOW alike AS (PARTITION BY html ORDER BY page_id DESC NULLS LAST))
SELECT page_id, strlen(html) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::INTEGER >> (15 - 5 * (i % 4))) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    if(is_response, 'response', 'revisit') AS record_type,
    if(is_response, NULL, response_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM ranked
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, if(len(words) < 2, words,
        list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

BASE_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS passage
    FROM split),
repeats AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeats, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""
