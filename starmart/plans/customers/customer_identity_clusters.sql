WITH RECURSIVE profiles AS (
    SELECT customer_key, customer_id, nullif(customer_number, '') AS number, birthdate,
        nullif(lower(trim(first_name, ' ')), '') AS given, nullif(lower(trim(last_name, ' ')), '') AS family
    FROM dim_customers
), links AS (
    SELECT a.customer_key AS one, b.customer_key AS other FROM profiles a JOIN profiles b USING (customer_id)
    UNION
    SELECT a.customer_key, b.customer_key FROM profiles a JOIN profiles b USING (number)
    UNION
    SELECT a.customer_key, b.customer_key FROM profiles a JOIN profiles b USING (birthdate, given, family)
), reached (customer_key, other) AS (
    SELECT customer_key, customer_key FROM profiles
    UNION
    SELECT customer_key, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT customer_key, min(other) AS cluster_key, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached
GROUP BY customer_key
