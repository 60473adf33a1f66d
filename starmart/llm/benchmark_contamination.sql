WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM {{folded_documents}}
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i + 1:i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM items
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (phrase, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
