WITH snapshots AS {{month_end_personas}}
SELECT coalesce(earlier.customer_persona, 'None') AS from_persona,
    later.customer_persona AS to_persona,
    count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY from_persona) AS transition_rate
FROM snapshots AS later
LEFT JOIN snapshots AS earlier
    ON earlier.customer_key = later.customer_key AND earlier.snapshot_date = DATE '2024-12-31'
WHERE later.snapshot_date = DATE '2025-12-31'
GROUP BY from_persona, to_persona
