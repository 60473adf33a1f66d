SELECT count(*) AS product_count,
    if(count(DISTINCT margin) > 1, corr(roi, margin), NULL) AS correlation,
    if(count(DISTINCT margin) > 1, regr_slope(roi, margin), NULL) AS slope,
    if(count(DISTINCT margin) > 1, regr_intercept(roi, margin), NULL) AS intercept
FROM (
    SELECT 10000 * total_profit / (100 * total_revenue) AS margin, 10000 * total_profit / (100 * total_cost) AS roi
    FROM {{product_base_metrics}}
    WHERE total_revenue > 0 AND total_cost > 0
)
