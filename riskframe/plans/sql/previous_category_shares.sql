SELECT sk_id_curr, 'prev_' || column_name || '_' || coalesce(category, 'nan') || '_mean' AS feature,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS value
FROM ({{previous_texts}})
GROUP BY sk_id_curr, column_name, category
