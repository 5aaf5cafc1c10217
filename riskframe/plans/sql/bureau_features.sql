WITH months AS (
    SELECT sk_id_bureau, min(months_balance) AS first_month, max(months_balance) AS last_month, count(*) AS size
    FROM bureau_balance GROUP BY sk_id_bureau
)
SELECT sk_id_curr,
    min(days_credit)::DOUBLE AS bureau_days_credit_min,
    max(days_credit)::DOUBLE AS bureau_days_credit_max,
    avg(days_credit) AS bureau_days_credit_mean,
    var_samp(days_credit) AS bureau_days_credit_var,
    min(days_credit_enddate)::DOUBLE AS bureau_days_credit_enddate_min,
    max(days_credit_enddate)::DOUBLE AS bureau_days_credit_enddate_max,
    avg(days_credit_enddate) AS bureau_days_credit_enddate_mean,
    avg(days_credit_update) AS bureau_days_credit_update_mean,
    max(credit_day_overdue)::DOUBLE AS bureau_credit_day_overdue_max,
    avg(credit_day_overdue) AS bureau_credit_day_overdue_mean,
    avg(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_mean,
    max(amt_credit_sum)::DOUBLE AS bureau_amt_credit_sum_max,
    avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
    coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_sum,
    max(amt_credit_sum_debt)::DOUBLE AS bureau_amt_credit_sum_debt_max,
    avg(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_mean,
    coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_credit_sum_debt_sum,
    avg(amt_credit_sum_limit) AS bureau_amt_credit_sum_limit_mean,
    coalesce(sum(amt_credit_sum_limit), 0) AS bureau_amt_credit_sum_limit_sum,
    avg(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_mean,
    avg(days_enddate_fact) AS bureau_days_enddate_fact_mean,
    avg(first_month) AS bureau_months_balance_min_mean,
    avg(last_month) AS bureau_months_balance_max_mean,
    avg(size) AS bureau_months_balance_size_mean,
    avg(days_credit) FILTER (credit_active = 'Active') AS bureau_active_days_credit_mean,
    max(days_credit) FILTER (credit_active = 'Active')::DOUBLE AS bureau_active_days_credit_max,
    avg(days_credit) FILTER (credit_active = 'Closed') AS bureau_closed_days_credit_mean,
    max(days_credit) FILTER (credit_active = 'Closed')::DOUBLE AS bureau_closed_days_credit_max
FROM ({{credits}}) LEFT JOIN months USING (sk_id_bureau)
GROUP BY sk_id_curr
