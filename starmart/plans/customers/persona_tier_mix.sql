SELECT customer_persona, pareto_tier,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT order_number) AS orders,
    sum(sales_amount) AS revenue,
    sum(line_profit) AS profit,
    round(1000000 * revenue / nullif(100 * sum(revenue) OVER (PARTITION BY customer_persona), 0)) / 100
        AS persona_revenue_pct
FROM {{star_lines}}
JOIN {{customer_persona}} USING (customer_key)
JOIN {{product_pareto_tier}} USING (product_key)
GROUP BY customer_persona, pareto_tier
