WITH scored AS (SELECT 0 AS part, target, margin AS risk FROM ({{out_of_fold_scores}}))
SELECT *, (SELECT avg(target) FROM application_train) AS base_rate
FROM (
    SELECT point, 1 / (1 + exp(-risk)) AS threshold, tp, fp, precision, recall FROM ({{curve_points}})
    UNION ALL
    SELECT 0, NULL, 0, 0, 1, 0
)
