SELECT sk_id_bureau, sk_id_curr, credit_active, amt_credit_sum_debt, days_credit_update, line_id,
    CASE WHEN line_id IS NULL THEN 'kept' WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated'
        ELSE 'inserted' END AS action
FROM (FROM ({{credits}}) UNION ALL BY NAME FROM ({{read_bureau_csv}}))
QUALIFY row_number() OVER (
    PARTITION BY sk_id_bureau ORDER BY days_credit_update DESC NULLS LAST, line_id DESC NULLS LAST
) = 1
