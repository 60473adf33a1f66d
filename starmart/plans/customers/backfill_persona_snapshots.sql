SELECT snapshot_date, customer_persona, count(*) AS customers, sum(total_profit) AS profit
FROM {{month_end_personas}}
WHERE year(snapshot_date) = 2025
GROUP BY ALL
