SELECT has_bureau, has_balance, has_previous, has_payments, count(*) AS n_applicants,
    count(target) AS n_labelled, count(*) FILTER (target = 1) AS n_positive, avg(target) AS default_rate
FROM (
    SELECT target,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau SEMI JOIN bureau_balance USING (sk_id_bureau)) AS has_balance,
        sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS has_previous,
        sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_payments
    FROM ({{applications}})
)
GROUP BY ALL
