WITH raw_lines AS (FROM products_csv), typed AS (
    SELECT line_id, file_name, line, well_quoted, texts,
        numbers[1] AS product_key, numbers[2] AS product_id, texts[3] AS product_number,
        texts[4] AS product_name, texts[5] AS category_id, texts[6] AS category,
        texts[7] AS subcategory, texts[8] AS maintenance, amounts[9] AS cost, texts[10] AS product_line,
        dates[11] AS start_date
    FROM {{split_lines}}
)
SELECT *,
    CASE
        WHEN trim(line, ' ') = '' THEN 'skipped'
        WHEN line = 'product_key,product_id,product_number,product_name,category_id,category,'
            || 'subcategory,maintenance,cost,product_line,start_date'
            THEN 'skipped'
        WHEN NOT well_quoted THEN 'quote'
        WHEN len(texts) <> 11 THEN 'field_count'
        WHEN (texts[1] IS NOT NULL AND product_key IS NULL)
            OR (texts[2] IS NOT NULL AND product_id IS NULL)
            OR (texts[9] IS NOT NULL AND cost IS NULL)
            OR (texts[11] IS NOT NULL AND start_date IS NULL) THEN 'type'
        WHEN {{product_text_too_long}} THEN 'length'
        WHEN product_key IS NULL THEN 'missing_key'
        ELSE 'accepted'
    END AS outcome
FROM typed
