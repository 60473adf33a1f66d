WITH profiles AS (
    SELECT 'fact_sales' AS table_name, *
    FROM (SELECT {{column_figures}} AS "\0" FROM fact_sales) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customers' AS table_name, *
    FROM (SELECT {{column_figures}} AS "\0" FROM dim_customers) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_products' AS table_name, *
    FROM (SELECT {{column_figures}} AS "\0" FROM dim_products) UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    figures.row_count AS row_count,
    figures.row_count - figures.filled AS null_count,
    figures.blank AS blank_count,
    figures.different AS distinct_count,
    CAST(figures.longest AS INTEGER) AS max_length
FROM profiles
