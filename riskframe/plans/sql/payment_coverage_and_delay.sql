SELECT sk_id_curr, sk_id_prev, num_instalment_number, payment_perc, payment_diff, dpd, dbd
FROM ({{measured_payments}})
