SELECT customer_key,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    country, age, total_orders, total_items,
    CAST(date_diff('month', last_order_date, DATE '2026-02-28') AS INTEGER) AS recency_months,
    lifespan_months, total_revenue, total_profit, avg_order_value,
    total_revenue / if(lifespan_months = 0, 1, lifespan_months) AS avg_monthly_spend
FROM {{lifetime_figures}}
JOIN dim_customers USING (customer_key)
JOIN {{customer_age_band}} USING (customer_key)
