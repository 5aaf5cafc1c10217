WITH scored AS (SELECT feature AS part, target, value AS risk FROM ({{application_numbers}}))
SELECT part AS feature, n_rows, n_positive, roc_auc FROM ({{curve_areas}})
