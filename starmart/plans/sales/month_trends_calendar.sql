WITH sold AS {{monthly_profit}}, calendar AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM sold
), filled AS (
    SELECT month_start, coalesce(monthly_profit, 0) AS monthly_profit, sales_year IS NOT NULL AS has_sales
    FROM calendar LEFT JOIN sold USING (month_start)
), compared AS (
    SELECT *,
        (SELECT monthly_profit FROM filled WHERE month_start = present.month_start - INTERVAL 1 MONTH) AS prev_month_profit,
        (SELECT monthly_profit FROM filled WHERE month_start = present.month_start - INTERVAL 1 YEAR) AS prev_year_profit
    FROM filled AS present
)
SELECT month_start,
    CAST(year(month_start) AS INTEGER) AS sales_year,
    CAST(month(month_start) AS INTEGER) AS sales_month,
    monthly_profit,
    prev_month_profit,
    round(1000000 * (monthly_profit - prev_month_profit) / nullif(100 * prev_month_profit, 0)) / 100 AS mom_growth_pct,
    prev_year_profit,
    round(1000000 * (monthly_profit - prev_year_profit) / nullif(100 * prev_year_profit, 0)) / 100 AS yoy_growth_pct,
    has_sales
FROM compared
