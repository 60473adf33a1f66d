WITH months AS (
    SELECT product_key, CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(line_profit) AS monthly_profit
    FROM {{product_lines}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT months.*, other.monthly_profit AS other_profit, date_diff('month', other.month_start, months.month_start) AS back
    FROM months JOIN months AS other USING (product_key)
), compared AS (
    SELECT product_key, month_start, monthly_profit,
        sum(other_profit) FILTER (back = 1) AS prev_month_profit,
        sum(other_profit) FILTER (back = 12) AS prev_year_profit,
        sum(other_profit) FILTER (back BETWEEN 0 AND 11) AS trailing_profit
    FROM pairs
    GROUP BY ALL
)
SELECT product_key, month_start, monthly_profit,
    prev_month_profit,
    round(1000000 * (monthly_profit - prev_month_profit) / nullif(100 * prev_month_profit, 0)) / 100 AS mom_growth_pct,
    prev_year_profit,
    round(1000000 * (monthly_profit - prev_year_profit) / nullif(100 * prev_year_profit, 0)) / 100 AS yoy_growth_pct,
    trailing_profit
FROM compared
