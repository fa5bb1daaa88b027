"""DuckDB SQL equivalents of some of the jobs in ``reports``, using their default settings."""

EXACT_DUPLICATE_REPORT_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

CONTAMINATION_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
),
next_words AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT text_no, item_id, is_item, least(10, len(words)) AS own_width, unnest(words) AS word,
                 generate_subscripts(words, 1) AS first_word FROM texts)
),
item_windows AS (SELECT item_id, own_width AS width, ten AS run FROM next_words WHERE is_item AND len(ten) = own_width),
runs AS (
    SELECT text_no, first_word, ten[:width] AS run
    FROM next_words, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
),
hits AS (
    SELECT text_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT text_no, item_id, unnest(range(first_word, first_word + width)) AS word_no
          FROM runs JOIN item_windows USING (run))
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no) WHERE NOT is_item
"""
