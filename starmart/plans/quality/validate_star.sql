WITH broken AS (
    SELECT 'fact_sales' AS table_name, [
        if(order_number IS NULL, 'missing_order_number', NULL),
        if(NOT EXISTS (FROM dim_customers WHERE customer_key = fact_sales.customer_key), 'unknown_customer', NULL),
        if(NOT EXISTS (FROM dim_products WHERE product_key = fact_sales.product_key), 'unknown_product', NULL),
        if(shipping_date < order_date, 'ship_before_order', NULL),
        if(quantity <= 0, 'nonpositive_quantity', NULL),
        if(length(order_number) > 20, 'too_long', NULL)
    ] AS rules
    FROM fact_sales
    UNION ALL
    SELECT 'dim_customers', [
        if(customer_key IS NULL OR count(*) OVER (PARTITION BY customer_key) > 1, 'bad_key', NULL),
        if({{customer_text_too_long}}, 'too_long', NULL)
    ]
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', [
        if(product_key IS NULL OR count(*) OVER (PARTITION BY product_key) > 1, 'bad_key', NULL),
        if(maintenance NOT IN ('Yes', 'No'), 'bad_maintenance', NULL),
        if({{product_text_too_long}}, 'too_long', NULL)
    ]
    FROM dim_products
), checks AS (
    SELECT table_name, unnest(names) AS rule
    FROM (VALUES
        ('fact_sales', [
            'missing_order_number', 'unknown_customer', 'unknown_product', 'ship_before_order',
            'nonpositive_quantity', 'too_long', 'any'
        ]),
        ('dim_customers', ['bad_key', 'too_long', 'any']),
        ('dim_products', ['bad_key', 'bad_maintenance', 'too_long', 'any'])
    ) AS listed (table_name, names)
)
SELECT table_name, rule,
    count(rules) AS checked_rows,
    count(*) FILTER (if(rule = 'any', list_count(rules) > 0, list_contains(rules, rule))) AS failed_rows
FROM checks LEFT JOIN broken USING (table_name)
GROUP BY ALL
