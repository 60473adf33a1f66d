SELECT customer_persona,
    count(*) AS customers,
    CAST(sum(total_orders) AS BIGINT) AS orders,
    sum(total_revenue) AS revenue,
    sum(total_profit) AS profit,
    round(1000000 * profit / nullif(100 * sum(profit) OVER (), 0)) / 100 AS profit_share_pct
FROM {{lifetime_figures}} JOIN {{customer_persona}} USING (customer_key)
GROUP BY customer_persona
