-- An expression: the Pareto tier of a row on a profit curve whose total is all_cents.
CASE
    WHEN total_profit < 0 THEN 'Loss Leader'
    WHEN 100 * running_profit / all_cents <= 0.80 THEN 'Top Tier'
    WHEN 100 * running_profit / all_cents <= 0.95 THEN 'Mid Tier'
    ELSE 'Long Tail'
END
