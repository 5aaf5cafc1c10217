SELECT sk_id_curr, origin,
    (SELECT count(*) FROM bureau b WHERE b.sk_id_curr = kept.sk_id_curr) AS bureau_rows,
    (SELECT count(*) FROM bureau_balance JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) b
     USING (sk_id_bureau) WHERE b.sk_id_curr = kept.sk_id_curr) AS balance_rows,
    (SELECT count(*) FROM previous_application p WHERE p.sk_id_curr = kept.sk_id_curr) AS previous_rows,
    (SELECT count(*) FROM installments_payments i WHERE i.sk_id_curr = kept.sk_id_curr) AS payment_rows
FROM (
    SELECT sk_id_curr, origin FROM ({{applications}})
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY sk_id_curr) <= 500
) kept
