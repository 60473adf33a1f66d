-- An expression: the figures of every column of a table, one struct per column.
{
    'row_count': count(*),
    'filled': count(COLUMNS(*)),
    'blank': count(if(trim(CAST(COLUMNS(*) AS VARCHAR), ' ') = '', 1, NULL)),
    'different': count(DISTINCT COLUMNS(*)),
    'longest': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(CAST(COLUMNS(*) AS VARCHAR)), NULL))
}
