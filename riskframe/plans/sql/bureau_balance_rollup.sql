SELECT sk_id_curr, 'bureau_' || shares.feature || '_mean' AS feature, avg(value) AS value, count(*) AS n_credits
FROM bureau JOIN ({{balance_features}}) shares USING (sk_id_bureau)
WHERE starts_with(shares.feature, 'status_')
GROUP BY sk_id_curr, shares.feature
