WITH credits AS (
    SELECT sk_id_bureau, min(months_balance) AS first_month, max(months_balance) AS last_month, count(*) AS size
    FROM bureau_balance GROUP BY sk_id_bureau
), counts AS (
    SELECT sk_id_bureau, coalesce(status, 'nan') AS label, count(*) AS n_rows FROM bureau_balance GROUP BY ALL
), grid AS (
    SELECT sk_id_bureau, size, unnest((SELECT list_distinct(list(label) || ['nan']) FROM counts)) AS label
    FROM credits
)
SELECT sk_id_bureau, 'status_' || label || '_mean' AS feature, coalesce(n_rows, 0) / size AS value
FROM grid LEFT JOIN counts USING (sk_id_bureau, label)
UNION ALL SELECT sk_id_bureau, 'months_balance_min', first_month FROM credits
UNION ALL SELECT sk_id_bureau, 'months_balance_max', last_month FROM credits
UNION ALL SELECT sk_id_bureau, 'months_balance_size', size FROM credits
