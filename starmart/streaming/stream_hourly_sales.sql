WITH inserts AS (
    SELECT DISTINCT *, epoch_us(published_at) - epoch_us(changed_at) > 86400000000 AS late
    FROM sales_feed
    WHERE op = 'insert'
)
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (NOT late) AS line_count,
    count(*) FILTER (late) AS late_lines,
    count(DISTINCT order_number) FILTER (NOT late) AS orders,
    CAST(sum(quantity) FILTER (NOT late) AS BIGINT) AS units,
    sum(sales_amount) FILTER (NOT late) AS revenue
FROM inserts
GROUP BY hour_start
