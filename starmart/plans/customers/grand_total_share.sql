SELECT customer_key, total_profit,
    sum(total_profit) OVER () AS grand_total,
    total_profit / nullif(grand_total, 0) AS share
FROM {{lifetime_figures}}
