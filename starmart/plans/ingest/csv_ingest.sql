SELECT table_name, file_name,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted_lines,
    count(*) FILTER (outcome NOT IN ('skipped', 'accepted')) AS rejected_lines
FROM {{line_outcomes}}
GROUP BY ALL
