WITH curve AS (
    SELECT customer_key, total_profit,
        row_number() OVER best_first AS profit_rank,
        sum(total_profit) OVER best_first AS running_profit,
        nullif(100 * sum(total_profit) OVER (), 0) AS all_cents
    FROM {{lifetime_figures}}
    WINDOW best_first AS (ORDER BY total_profit DESC NULLS LAST, customer_key)
)
SELECT * EXCLUDE (all_cents),
    round(1000000 * running_profit / all_cents) / 100 AS cumulative_profit_pct,
    {{tier_of_row}} AS pareto_tier
FROM curve
