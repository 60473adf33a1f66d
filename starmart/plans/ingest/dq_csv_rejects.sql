SELECT table_name, line_id, file_name, line, outcome AS reason
FROM {{line_outcomes}}
WHERE outcome NOT IN ('skipped', 'accepted')
