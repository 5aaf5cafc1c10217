WITH cells AS (
    SELECT sk_id_curr, origin, target, raw IS NULL AS missing FROM ({{application_numbers}})
    UNION ALL
    SELECT sk_id_curr, origin, target, category IS NULL FROM ({{application_texts}})
)
SELECT sk_id_curr, origin, target, CASE WHEN target IS NULL THEN 'score' ELSE 'train' END AS role,
    count(*) FILTER (missing)::INT AS n_missing
FROM cells
GROUP BY sk_id_curr, origin, target
