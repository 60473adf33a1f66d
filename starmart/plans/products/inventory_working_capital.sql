WITH readings AS (
    SELECT product_key, stock_date AS day, min(units_on_hand) AS level
    FROM stock_levels
    WHERE stock_date IS NOT NULL AND units_on_hand IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT product_key, cost, coalesce(pareto_tier, 'Unsold') AS pareto_tier,
        unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM dim_products LEFT JOIN {{product_pareto_tier}} USING (product_key)
), sold AS (
    SELECT product_key, order_date AS day, sum(cost * quantity) AS cost_of_sales
    FROM fact_sales JOIN dim_products USING (product_key)
    GROUP BY ALL
), months AS (
    SELECT pareto_tier, date_trunc('month', day)::DATE AS month_start, count(DISTINCT product_key) AS sku_count,
        avg((level > 0)::INT) AS availability,
        sum(greatest(level, 0)) / any_value(day(last_day(day))) AS avg_units,
        coalesce(sum(greatest(level, 0) * cost), 0) / any_value(day(last_day(day))) AS avg_stock_value,
        coalesce(sum(cost_of_sales), 0) AS cost_of_sales
    FROM (FROM calendar ASOF JOIN readings USING (product_key, day)) LEFT JOIN sold USING (product_key, day)
    GROUP BY ALL
)
SELECT *, cost_of_sales / nullif(avg_stock_value, 0) AS turns FROM months
