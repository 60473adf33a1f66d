-- The fields of each row of raw_lines as text, and as far as they are whole numbers, money or dates.
SELECT *,
    regexp_full_match(line || ',', '(( *"([^"]|"")*" *|[^",]*),)+') AS well_quoted,
    [trim(field, ' ') FOR field IN regexp_extract_all(line || ',', '( *"([^"]|"")*" *|[^",]*),', 1)] AS fields,
    [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN fields] AS texts,
    [try_cast(if(text SIMILAR TO '-?[0-9]+', text, NULL) AS BIGINT) FOR text IN texts] AS numbers,
    [try_cast(if(text SIMILAR TO '-?[0-9]+(\.[0-9][0-9]?)?', text, NULL) AS DECIMAL(18, 2)) FOR text IN texts] AS amounts,
    [try_cast(if(text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001', text, NULL) AS DATE) FOR text IN texts] AS dates
FROM raw_lines
