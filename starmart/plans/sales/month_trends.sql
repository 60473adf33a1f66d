SELECT month_start, sales_year, sales_month, monthly_profit,
    prev_month_profit,
    round(1000000 * (monthly_profit - prev_month_profit) / nullif(100 * prev_month_profit, 0)) / 100 AS mom_growth_pct,
    prev_year_profit,
    round(1000000 * (monthly_profit - prev_year_profit) / nullif(100 * prev_year_profit, 0)) / 100 AS yoy_growth_pct
FROM {{monthly_lag}}
