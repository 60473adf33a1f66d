WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 34)) AS start,
        unnest([array_to_string(words[i + 1:i + 35], ' ') FOR i IN range(len(words) - 34)]) AS phrase
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
