SELECT sk_id_curr, avg(probability) AS score, min(probability) AS score_min, max(probability) AS score_max
FROM (
    SELECT sk_id_curr, 1 / (1 + exp(-margin)) AS probability
    FROM ({{staged_margins}}) JOIN ({{best_iteration}}) USING (fold)
    WHERE target IS NULL AND round_no = best_round
)
GROUP BY sk_id_curr
