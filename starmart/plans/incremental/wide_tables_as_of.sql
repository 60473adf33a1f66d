-- Control figures of the four tables on the day `as_of` of a one-row table `state`.
WITH all_sales AS (FROM sales_feed), all_customers AS (FROM customer_feed), all_products AS (FROM product_feed),
    day_end AS (SELECT epoch_us((as_of + 1)::TIMESTAMP) FROM state)
FROM (
    WITH sales_feed AS (FROM all_sales WHERE epoch_us(published_at) < (FROM day_end)),
        customer_feed AS (FROM all_customers WHERE epoch_us(published_at) < (FROM day_end)),
        product_feed AS (FROM all_products WHERE epoch_us(published_at) < (FROM day_end)),
        merged_sales AS {{upsert_fact_sales}},
        merged_customers AS {{upsert_dim_customers}},
        merged_products AS {{upsert_dim_products}}
    FROM (
        WITH fact_sales AS (FROM merged_sales),
            dim_customers AS (FROM merged_customers),
            dim_products AS (FROM merged_products)
        SELECT (FROM state) AS as_of, 'customer_360' AS table_name, count(*) AS row_count,
            sum(total_profit) AS control_total,
            sum(
                year(as_of) - year(birthdate) - (birthdate + to_years((year(as_of) - year(birthdate))::INT) > as_of)::INT
            )::BIGINT AS age_total,
            sum(date_diff('month', last_order_date, as_of))::BIGINT AS recency_total
        FROM {{lifetime_figures}} JOIN dim_customers USING (customer_key), state
        UNION ALL
        SELECT (FROM state), 'product_360', count(*), sum(total_profit), NULL, NULL FROM {{product_base_metrics}}
        UNION ALL
        SELECT (FROM state), 'month_trends', count(*), sum(monthly_profit), NULL, NULL FROM {{monthly_profit}}
        UNION ALL
        SELECT (FROM state), 'country_logistics', count(*), sum(late_orders)::DECIMAL(38, 2), NULL, NULL
        FROM {{country_logistics}}
    )
)
