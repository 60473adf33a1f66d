WITH raw_lines AS (FROM sales_csv), typed AS (
    SELECT line_id, file_name, line, well_quoted, texts,
        texts[1] AS order_number, numbers[2] AS product_key, numbers[3] AS customer_key,
        dates[4] AS order_date, dates[5] AS shipping_date, dates[6] AS due_date,
        amounts[7] AS sales_amount, try_cast(numbers[8] AS INTEGER) AS quantity, amounts[9] AS price
    FROM {{split_lines}}
)
SELECT *,
    CASE
        WHEN trim(line, ' ') = '' THEN 'skipped'
        WHEN line = 'order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price'
            THEN 'skipped'
        WHEN NOT well_quoted THEN 'quote'
        WHEN len(texts) <> 9 THEN 'field_count'
        WHEN (texts[2] IS NOT NULL AND product_key IS NULL)
            OR (texts[3] IS NOT NULL AND customer_key IS NULL)
            OR (texts[4] IS NOT NULL AND order_date IS NULL)
            OR (texts[5] IS NOT NULL AND shipping_date IS NULL)
            OR (texts[6] IS NOT NULL AND due_date IS NULL)
            OR (texts[7] IS NOT NULL AND sales_amount IS NULL)
            OR (texts[8] IS NOT NULL AND quantity IS NULL)
            OR (texts[9] IS NOT NULL AND price IS NULL) THEN 'type'
        WHEN length(order_number) > 20 THEN 'length'
        ELSE 'accepted'
    END AS outcome
FROM typed
