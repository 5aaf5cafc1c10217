SELECT sk_id_curr, fold, target, margin, 1 / (1 + exp(-margin)) AS score
FROM ({{staged_margins}})
WHERE target IS NOT NULL AND own_fold AND round_no = n_rounds
