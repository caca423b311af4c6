"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

WORDS_OUTSIDE_REPEATED_WINDOWS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first_place,
           unnest([array_to_string(words[place:place + 12], ' ') FOR place IN range(1, len(words) - 11)]) AS content
    FROM texts
),
repeats AS (SELECT doc_id, first_place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT doc_id, unnest(range(first_place, first_place + 13)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

ITEMS_CONTAINED_IN_DOCUMENTS = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
),
shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, len(words) - 3)]) AS shingle
    FROM texts
),
items AS (
    SELECT id AS item_id, shingle, (count(*) OVER (PARTITION BY id))::INTEGER AS n_item_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, n_item_shingles, count(*)::INTEGER AS n_shared, count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE NOT is_item
GROUP BY id, item_id, n_item_shingles
HAVING containment >= 0.8
"""
