SELECT file_name,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines,
    count(*) FILTER (outcome NOT IN ('skipped', 'accepted')) AS rejected_lines,
    sum(sales_amount) FILTER (outcome = 'accepted') AS revenue
FROM {{parsed_sales}}
GROUP BY file_name
