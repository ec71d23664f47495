"""Brute-force DuckDB reference SQL for the corpus queries that have an exact result."""

CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS text_no, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
        unnest(range(1, len(words) - size + 2)) AS starts(start)
), following AS (
    SELECT text_no, start,
        list(word) OVER (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT text_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts WHERE NOT is_item)
), passages AS (
    SELECT text_no, size, start, array_to_string(next_words[:size], ' ') AS passage
    FROM following, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT text_no, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT text_no, item_id, unnest(range(start, start + size)) AS place FROM passages NATURAL JOIN windows)
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no) WHERE NOT is_item
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT text_no,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM (SELECT text_no, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW text AS (PARTITION BY text_no ORDER BY place) QUALIFY place <= greatest(n - 4, 0)
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.text_no, b.text_no AS neighbour FROM members a JOIN members b USING (shingle)
    GROUP BY a.text_no, b.text_no, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(text_no, other_id) AS (
    SELECT text_no, doc_id FROM texts UNION SELECT neighbour, other_id FROM reached JOIN links USING (text_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM texts JOIN (SELECT text_no, min(other_id) AS component_id FROM reached GROUP BY text_no) USING (text_no)
LEFT JOIN (SELECT DISTINCT text_no, size FROM members) USING (text_no)
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content)
"""
