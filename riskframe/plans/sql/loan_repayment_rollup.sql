SELECT sk_id_curr, count(*) AS n_loans, count(size) AS n_paid_loans, avg(size) AS size_mean,
    avg(dpd_max) AS dpd_max_mean, avg(dpd_mean) AS dpd_mean_mean, avg(amt_payment_mean) AS amt_payment_mean_mean
FROM previous_application LEFT JOIN (
    SELECT sk_id_prev, count(*) AS size, max(dpd) AS dpd_max, avg(dpd) AS dpd_mean,
        avg(amt_payment) AS amt_payment_mean
    FROM ({{measured_payments}}) GROUP BY sk_id_prev
) USING (sk_id_prev)
GROUP BY sk_id_curr
