-- The feature matrix as one row per applicant and feature. A history that an applicant lacks has no rows.
SELECT sk_id_curr, feature, value FROM ({{application_numbers}})
UNION ALL
SELECT sk_id_curr, feature, value
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr, target, days_employed, indicators))::DOUBLE
      FROM ({{application_features}}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT sk_id_curr, indicator, (texts.category IS NOT DISTINCT FROM vocabulary.category)::DOUBLE
FROM ({{application_texts}}) texts JOIN ({{category_vocabulary}}) vocabulary USING (column_name)
WHERE source = 'application'
UNION ALL
SELECT sk_id_curr, feature, value
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM ({{bureau_features}}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT sk_id_curr, feature, value FROM ({{bureau_category_shares}})
UNION ALL
SELECT sk_id_curr, feature, value FROM ({{bureau_balance_rollup}})
UNION ALL
SELECT sk_id_curr, feature, value
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM ({{previous_application_features}}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
UNION ALL
SELECT sk_id_curr, 'prev_' || indicator || '_mean', avg((texts.category IS NOT DISTINCT FROM vocabulary.category)::INT)
FROM ({{previous_texts}}) texts JOIN ({{category_vocabulary}}) vocabulary USING (column_name)
WHERE source = 'previous_application'
GROUP BY sk_id_curr, indicator
UNION ALL
SELECT sk_id_curr, feature, value
FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM ({{installment_features}}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr))))
