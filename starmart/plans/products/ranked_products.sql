-- The sold products on the cumulative profit curve.
SELECT *,
    round(100000000 * total_profit / all_cents) / 10000 AS profit_contribution_pct,
    round(1000000 * running_profit / all_cents) / 100 AS cumulative_profit_pct,
    {{tier_of_row}} AS pareto_tier
FROM (
    SELECT *,
        row_number() OVER best_first AS profit_rank,
        sum(total_profit) OVER best_first AS running_profit,
        sum(total_profit) OVER () AS grand_profit,
        nullif(100 * grand_profit, 0) AS all_cents
    FROM {{product_base_metrics}}
    WINDOW best_first AS (ORDER BY total_profit DESC NULLS LAST, product_key)
)
