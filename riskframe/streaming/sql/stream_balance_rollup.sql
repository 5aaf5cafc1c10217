SELECT sk_id_curr, count(*) AS n_credits, avg(size) AS months_balance_size_mean,
    avg(last_month) AS months_balance_max_mean, avg(closed / size) AS closed_share_mean,
    avg(in_arrears / size) AS arrears_share_mean
FROM bureau JOIN (
    SELECT sk_id_bureau, count(*) AS size, max(months_balance) AS last_month,
        count(*) FILTER (status = 'C') AS closed, count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS in_arrears
    FROM bureau_balance GROUP BY sk_id_bureau
) USING (sk_id_bureau)
GROUP BY sk_id_curr
