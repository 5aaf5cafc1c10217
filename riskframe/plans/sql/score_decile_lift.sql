WITH deciles AS (
    SELECT decile, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive, avg(score) AS mean_score,
        avg(target) AS default_rate
    FROM (
        SELECT target, score,
            (1 + 10 * (row_number() OVER (ORDER BY margin DESC, sk_id_curr) - 1) // count(*) OVER ())::INT AS decile
        FROM ({{out_of_fold_scores}})
    ) GROUP BY decile
)
SELECT *, default_rate / nullif((SELECT avg(target) FROM application_train), 0) AS lift,
    sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0) AS cumulative_recall
FROM deciles
