-- One row per application and numeric field. Unlike raw, value treats the no-date marker as missing.
SELECT sk_id_curr, origin, target, feature, if(isnan(cell), NULL, cell) AS raw,
    CASE WHEN feature = 'days_employed' AND cell = 365243 THEN NULL ELSE if(isnan(cell), NULL, cell) END AS value
FROM (
    SELECT sk_id_curr, origin, target,
        COLUMNS(* EXCLUDE (sk_id_curr, origin, target, {{application_text_columns}}))::DOUBLE
    FROM ({{applications}})
) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, origin, target))))
