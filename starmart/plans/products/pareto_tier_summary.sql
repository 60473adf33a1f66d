SELECT pareto_tier,
    count(*) AS sku_count,
    round(10000 * sku_count / sum(sku_count) OVER ()) / 100 AS sku_share_pct,
    CAST(sum(total_units) AS BIGINT) AS units,
    sum(total_revenue) AS revenue,
    sum(total_profit) AS profit,
    round(1000000 * profit / any_value(all_cents)) / 100 AS profit_share_pct
FROM {{ranked_products}}
GROUP BY pareto_tier
