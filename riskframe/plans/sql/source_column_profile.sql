SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (is_marker) AS n_sentinel,
    min(value) FILTER (NOT is_marker) AS min_value, max(value) FILTER (NOT is_marker) AS max_value,
    avg(value) FILTER (NOT is_marker) AS mean_value
FROM (SELECT *, starts_with(column_name, 'days_') AND value = 365243 AS is_marker FROM ({{source_numbers}}))
WHERE NOT starts_with(column_name, 'sk_id_')
GROUP BY table_name, column_name
