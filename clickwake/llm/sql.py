"""DuckDB reference queries for the operators expressible in plain SQL. Tests compare Spark's results against them."""

CONTAMINATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
words AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(10, len(words)) AS width FROM words WHERE side = 'item' AND len(words) > 0),
windows AS (
    SELECT side, id, width, unnest([
        {'first': first, 'passage': array_to_string(words[first:first + width - 1], ' ')}
        FOR first IN range(1, len(words) - width + 2)
    ], recursive := true)
    FROM words JOIN widths ON side = 'document' OR width = least(10, len(words))
),
hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.first, document.first + item.width)) AS word
    FROM windows AS document JOIN windows AS item USING (passage)
    WHERE document.side = 'document' AND item.side = 'item'
),
found AS (SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY id)
SELECT
    id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM words LEFT JOIN found USING (id)
WHERE side = 'document'
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT
    doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
WINDOW same AS (PARTITION BY text)
"""
