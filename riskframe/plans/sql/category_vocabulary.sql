WITH cells AS (
    SELECT 'application' AS source, column_name, category FROM ({{application_texts}})
    UNION ALL SELECT 'bureau', column_name, category FROM ({{bureau_texts}})
    UNION ALL SELECT 'bureau_balance', 'status', status FROM bureau_balance
    UNION ALL SELECT 'previous_application', column_name, category FROM ({{previous_texts}})
), entries AS (
    SELECT source, column_name, category, count(*) AS n_rows FROM cells WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT source, column_name, NULL, count(*) - count(category) FROM cells GROUP BY source, column_name
)
SELECT source, column_name,
    row_number() OVER (PARTITION BY source, column_name ORDER BY category NULLS LAST)::INT AS position,
    category, column_name || '_' || coalesce(category, 'nan') AS indicator, n_rows
FROM entries
