WITH days AS (
    SELECT product_key, DATE '2025-01-01' + CAST(unnest(range(365)) AS INTEGER) AS order_date
    FROM {{product_pareto_tier}}
    WHERE pareto_tier = 'Top Tier'
), demand AS (
    SELECT product_key, order_date, coalesce(sum(quantity) FILTER (quantity > 0), 0) AS units
    FROM days LEFT JOIN fact_sales USING (product_key, order_date)
    GROUP BY ALL
)
SELECT product_key,
    avg(units) AS mean_daily_units,
    stddev_samp(units) AS stddev_daily_units,
    1.645 * stddev_daily_units * sqrt(7) AS safety_stock,
    7 * mean_daily_units + safety_stock AS reorder_point
FROM demand
GROUP BY product_key
