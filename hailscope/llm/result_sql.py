"""Reference DuckDB SQL for the corpus queries that can be expressed in SQL."""

EQUAL_TEXT_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), following AS MATERIALIZED (
    SELECT * EXCLUDE (word),
           list(word) OVER (PARTITION BY row_id ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_id, id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM texts)
), windows AS MATERIALIZED (
    SELECT id::VARCHAR AS item, len(ahead) AS width, ahead AS phrase
    FROM following WHERE is_item AND (start = 1 OR len(ahead) = 10)
), phrases AS (
    SELECT row_id, start, ahead[:width] AS phrase
    FROM following JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)
           FILTER (item IS NOT NULL)) AS items
    FROM (SELECT row_id, item, unnest(range(start, start + width)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.row_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id) WHERE NOT is_item
"""
