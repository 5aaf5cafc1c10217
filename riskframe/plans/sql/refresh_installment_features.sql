SELECT sk_id_curr, last_batch, instal_count, instal_num_instalment_version_nunique, instal_dpd_max,
    instal_dpd_mean, instal_amt_payment_sum, instal_payment_diff_var
FROM ({{installment_features}}) JOIN (
    SELECT sk_id_curr, max(CASE WHEN days_instalment >= -30 THEN 3 WHEN days_instalment >= -60 THEN 2
        WHEN days_instalment >= -90 THEN 1 ELSE 0 END) AS last_batch
    FROM ({{measured_payments}}) GROUP BY sk_id_curr
) USING (sk_id_curr)
