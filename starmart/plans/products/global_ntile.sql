SELECT product_key, total_units, total_profit,
    CAST(ntile(10) OVER (ORDER BY total_units NULLS FIRST, product_key) AS INTEGER) AS units_tile,
    CAST(ntile(10) OVER (ORDER BY total_profit NULLS FIRST, product_key) AS INTEGER) AS profit_tile
FROM {{product_base_metrics}}
