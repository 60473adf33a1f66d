SELECT category,
    count(*) AS sku_count,
    CAST(sum(total_units) AS BIGINT) AS units,
    sum(total_revenue) AS revenue,
    sum(total_profit) AS profit,
    round(1000000 * profit / nullif(100 * revenue, 0)) / 100 AS margin_pct,
    round(10000 * units / nullif(sum(units) OVER (), 0)) / 100 AS unit_share_pct,
    round(1000000 * profit / nullif(100 * sum(profit) OVER (), 0)) / 100 AS profit_share_pct
FROM {{product_base_metrics}}
GROUP BY category
