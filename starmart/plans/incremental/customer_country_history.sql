WITH states AS (
    SELECT customer_key, changed_at AS valid_from, op <> 'delete' AS present, if(present, country, NULL) AS country
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT customer_key, NULL, true, country FROM dim_customers
), turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER in_time OR country IS DISTINCT FROM lag(country) OVER in_time
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT customer_key,
    CAST(row_number() OVER (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
    country, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE present
