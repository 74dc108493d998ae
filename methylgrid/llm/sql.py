"""DuckDB reference queries that the tests compare with the output of the predefined jobs."""

EXACT_COPY_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size,
    row_number() OVER ranked = 1 AS kept, sha256(squeezed) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY squeezed ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

SEEKABLE_WARC_BUNDLES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 AND page_id < max(page_id) OVER equal
        THEN max(page_id) OVER equal END AS refers_to
    FROM payloads
    WINDOW equal AS (PARTITION BY payload)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') = '' AS is_empty,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT * EXCLUDE (parts), unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM texts
    )
),
spread AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 5 AS goes
    FROM lines GROUP BY content
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
    count(*) FILTER (NOT is_empty) AS n_lines, count(*) FILTER (goes) AS n_removed_lines
FROM lines JOIN spread USING (content)
GROUP BY row_no, doc_id
"""
