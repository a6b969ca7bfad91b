"""DuckDB SQL reference implementations that the tests use to verify selected corpus queries."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31), 1)
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM hashed
"""
