SELECT customer_key,
    CAST(ntile(5) OVER (ORDER BY recency_months DESC NULLS LAST, customer_key) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY total_orders, customer_key) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY total_profit NULLS FIRST, customer_key) AS INTEGER) AS m_score
FROM {{customer_base_metrics}}
