WITH present AS (
    SELECT sk_id_curr, name_contract_status AS status, hour_appr_process_start, days_decision,
        if(isnan(COLUMNS('^amt_|^rate_|^cnt_')), NULL, COLUMNS('^amt_|^rate_|^cnt_')),
        if(isnan(amt_application - amt_credit), NULL, amt_application - amt_credit) AS application_credit_diff
    FROM previous_application
)
SELECT sk_id_curr,
    min(amt_annuity)::DOUBLE AS prev_amt_annuity_min,
    max(amt_annuity)::DOUBLE AS prev_amt_annuity_max,
    avg(amt_annuity) AS prev_amt_annuity_mean,
    min(amt_application)::DOUBLE AS prev_amt_application_min,
    max(amt_application)::DOUBLE AS prev_amt_application_max,
    avg(amt_application) AS prev_amt_application_mean,
    min(amt_credit)::DOUBLE AS prev_amt_credit_min,
    max(amt_credit)::DOUBLE AS prev_amt_credit_max,
    avg(amt_credit) AS prev_amt_credit_mean,
    min(application_credit_diff)::DOUBLE AS prev_application_credit_diff_min,
    max(application_credit_diff)::DOUBLE AS prev_application_credit_diff_max,
    avg(application_credit_diff) AS prev_application_credit_diff_mean,
    var_samp(application_credit_diff) AS prev_application_credit_diff_var,
    min(amt_down_payment)::DOUBLE AS prev_amt_down_payment_min,
    max(amt_down_payment)::DOUBLE AS prev_amt_down_payment_max,
    avg(amt_down_payment) AS prev_amt_down_payment_mean,
    min(amt_goods_price)::DOUBLE AS prev_amt_goods_price_min,
    max(amt_goods_price)::DOUBLE AS prev_amt_goods_price_max,
    avg(amt_goods_price) AS prev_amt_goods_price_mean,
    min(hour_appr_process_start)::DOUBLE AS prev_hour_appr_process_start_min,
    max(hour_appr_process_start)::DOUBLE AS prev_hour_appr_process_start_max,
    avg(hour_appr_process_start) AS prev_hour_appr_process_start_mean,
    min(rate_down_payment)::DOUBLE AS prev_rate_down_payment_min,
    max(rate_down_payment)::DOUBLE AS prev_rate_down_payment_max,
    avg(rate_down_payment) AS prev_rate_down_payment_mean,
    min(days_decision)::DOUBLE AS prev_days_decision_min,
    max(days_decision)::DOUBLE AS prev_days_decision_max,
    avg(days_decision) AS prev_days_decision_mean,
    avg(cnt_payment) AS prev_cnt_payment_mean,
    coalesce(sum(cnt_payment), 0) AS prev_cnt_payment_sum,
    avg(amt_credit) FILTER (status = 'Approved') AS approved_amt_credit_mean,
    sum(coalesce(amt_credit, 0)) FILTER (status = 'Approved') AS approved_amt_credit_sum,
    avg(amt_credit) FILTER (status = 'Refused') AS refused_amt_credit_mean,
    sum(coalesce(amt_credit, 0)) FILTER (status = 'Refused') AS refused_amt_credit_sum
FROM present
GROUP BY sk_id_curr
