SELECT decisions.*, approved_amt_credit_mean, approved_amt_credit_sum, refused_amt_credit_mean, refused_amt_credit_sum
FROM (
    SELECT sk_id_curr, count(*) AS n_applications, max(days_decision) AS days_decision_max,
        count(*) FILTER (name_contract_status = 'Approved') / count(*) AS approved_share,
        count(*) FILTER (name_contract_status = 'Refused') / count(*) AS refused_share
    FROM previous_application GROUP BY sk_id_curr
) decisions JOIN ({{previous_application_features}}) USING (sk_id_curr)
