FROM (WITH state AS (SELECT DATE '2025-12-31' AS as_of) FROM {{wide_tables_as_of}})
UNION ALL
FROM (WITH state AS (SELECT DATE '2026-01-31' AS as_of) FROM {{wide_tables_as_of}})
UNION ALL
FROM (WITH state AS (SELECT DATE '2026-02-28' AS as_of) FROM {{wide_tables_as_of}})
