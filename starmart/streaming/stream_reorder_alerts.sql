WITH latest AS (
    FROM stock_levels
    WHERE stock_date IS NOT NULL AND units_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY stock_date DESC, units_on_hand) = 1
)
SELECT product_key, stock_date, units_on_hand, safety_stock, reorder_point,
    CASE WHEN units_on_hand <= 0 THEN 'out' WHEN units_on_hand < safety_stock THEN 'below_buffer' ELSE 'reorder' END
        AS status,
    greatest(units_on_hand, 0) / nullif(mean_daily_units, 0) AS days_of_cover
FROM latest JOIN {{top_tier_safety_stock}} USING (product_key)
WHERE units_on_hand <= reorder_point
