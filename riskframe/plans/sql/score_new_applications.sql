SELECT sk_id_curr, avg(1 / (1 + exp(-margin))) AS target
FROM (FROM ({{staged_margins}}) WHERE target IS NULL AND round_no = n_rounds)
GROUP BY sk_id_curr
