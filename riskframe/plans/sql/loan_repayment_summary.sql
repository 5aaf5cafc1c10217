SELECT sk_id_prev, sk_id_curr, paid.* EXCLUDE (sk_id_prev)
FROM previous_application LEFT JOIN (
    SELECT sk_id_prev, count(*) AS n_payments, count(DISTINCT num_instalment_version) AS n_versions,
        max(dpd) AS dpd_max, avg(dpd) AS dpd_mean, coalesce(sum(amt_payment), 0) AS amt_payment_sum,
        var_samp(payment_diff) AS payment_diff_var
    FROM ({{measured_payments}}) GROUP BY sk_id_prev
) paid USING (sk_id_prev)
WHERE name_contract_status = 'Approved'
