WITH raw_lines AS (FROM customers_csv), typed AS (
    SELECT line_id, file_name, line, well_quoted, texts,
        numbers[1] AS customer_key, numbers[2] AS customer_id, texts[3] AS customer_number,
        texts[4] AS first_name, texts[5] AS last_name, texts[6] AS country, texts[7] AS marital_status,
        texts[8] AS gender, dates[9] AS birthdate, dates[10] AS create_date
    FROM {{split_lines}}
)
SELECT *,
    CASE
        WHEN trim(line, ' ') = '' THEN 'skipped'
        WHEN line = 'customer_key,customer_id,customer_number,first_name,last_name,country,'
            || 'marital_status,gender,birthdate,create_date'
            THEN 'skipped'
        WHEN NOT well_quoted THEN 'quote'
        WHEN len(texts) <> 10 THEN 'field_count'
        WHEN (texts[1] IS NOT NULL AND customer_key IS NULL)
            OR (texts[2] IS NOT NULL AND customer_id IS NULL)
            OR (texts[9] IS NOT NULL AND birthdate IS NULL)
            OR (texts[10] IS NOT NULL AND create_date IS NULL) THEN 'type'
        WHEN {{customer_text_too_long}} THEN 'length'
        WHEN customer_key IS NULL THEN 'missing_key'
        ELSE 'accepted'
    END AS outcome
FROM typed
