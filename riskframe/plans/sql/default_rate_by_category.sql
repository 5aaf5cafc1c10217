WITH cells AS (
    SELECT column_name, coalesce(category, 'nan') AS category, target FROM ({{application_texts}})
    WHERE target IS NOT NULL
    UNION ALL
    SELECT 'all', 'all', target FROM application_train
)
SELECT column_name, category, count(target) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
    avg(target) AS default_rate, avg(target) / nullif((SELECT avg(target) FROM application_train), 0) AS lift
FROM cells
GROUP BY column_name, category
