SELECT *,
    lag(monthly_profit) OVER in_time AS prev_month_profit,
    lag(monthly_profit, 12) OVER in_time AS prev_year_profit
FROM {{monthly_profit}}
WINDOW in_time AS (ORDER BY month_start)
