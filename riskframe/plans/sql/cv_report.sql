WITH scored AS (SELECT unnest([fold, 0]) AS part, target, margin AS risk FROM ({{out_of_fold_scores}}))
SELECT part AS fold, * EXCLUDE (part) FROM ({{curve_areas}})
