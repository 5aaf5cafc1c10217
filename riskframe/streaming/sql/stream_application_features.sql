WITH derived AS ({{application_ratios}}), texts AS ({{application_texts}}), unseen AS (
    SELECT sk_id_curr, count(category)::INT AS n_unseen
    FROM texts ANTI JOIN (FROM texts WHERE origin = 'application_train') USING (column_name, category)
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, payment_rate,
    coalesce(deviation, (SELECT avg(deviation) FROM derived WHERE origin = 'application_train')) AS ext_sources_std,
    coalesce(n_unseen, 0) AS n_unseen, bureau_days_credit_mean, prev_amt_credit_mean, instal_count
FROM derived
LEFT JOIN unseen USING (sk_id_curr)
LEFT JOIN ({{bureau_features}}) USING (sk_id_curr)
LEFT JOIN ({{previous_application_features}}) USING (sk_id_curr)
LEFT JOIN ({{installment_features}}) USING (sk_id_curr)
WHERE origin = 'application_test'
