SELECT sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    max(dpd)::DOUBLE AS instal_dpd_max,
    avg(dpd) AS instal_dpd_mean,
    coalesce(sum(dpd), 0) AS instal_dpd_sum,
    max(dbd)::DOUBLE AS instal_dbd_max,
    avg(dbd) AS instal_dbd_mean,
    coalesce(sum(dbd), 0) AS instal_dbd_sum,
    max(payment_perc) AS instal_payment_perc_max,
    nullif(sum(payment_perc) / count(payment_perc), 'NaN') AS instal_payment_perc_mean,
    nullif(coalesce(sum(payment_perc), 0), 'NaN') AS instal_payment_perc_sum,
    CASE WHEN NOT bool_or(isinf(payment_perc))
        THEN var_samp(payment_perc) FILTER (isfinite(payment_perc)) END AS instal_payment_perc_var,
    max(payment_diff)::DOUBLE AS instal_payment_diff_max,
    avg(payment_diff) AS instal_payment_diff_mean,
    coalesce(sum(payment_diff), 0) AS instal_payment_diff_sum,
    var_samp(payment_diff) AS instal_payment_diff_var,
    max(amt_instalment)::DOUBLE AS instal_amt_instalment_max,
    avg(amt_instalment) AS instal_amt_instalment_mean,
    coalesce(sum(amt_instalment), 0) AS instal_amt_instalment_sum,
    min(amt_payment)::DOUBLE AS instal_amt_payment_min,
    max(amt_payment)::DOUBLE AS instal_amt_payment_max,
    avg(amt_payment) AS instal_amt_payment_mean,
    coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum,
    max(days_entry_payment)::DOUBLE AS instal_days_entry_payment_max,
    avg(days_entry_payment) AS instal_days_entry_payment_mean,
    coalesce(sum(days_entry_payment), 0) AS instal_days_entry_payment_sum,
    count(*) AS instal_count
FROM ({{measured_payments}})
GROUP BY sk_id_curr
