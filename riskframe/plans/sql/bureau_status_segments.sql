SELECT sk_id_curr, credit_active, count(*) AS n_rows, count(DISTINCT sk_id_bureau) AS n_credits,
    avg(days_credit) AS days_credit_mean, max(days_credit) AS days_credit_max,
    coalesce(sum(amt_credit_sum_debt), 0) AS amt_credit_sum_debt_sum
FROM ({{credits}})
WHERE credit_active IS NOT NULL
GROUP BY sk_id_curr, credit_active
