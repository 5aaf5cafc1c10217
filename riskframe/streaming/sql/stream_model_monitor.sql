SELECT *, sum(n_positive) OVER riskier / sum(n_rows) OVER riskier AS precision,
    sum(n_positive) OVER riskier / nullif(sum(n_positive) OVER (), 0) AS recall
FROM (
    SELECT floor(score * 100)::INT AS band, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
        avg(score) AS mean_score, avg(target) AS default_rate
    FROM ({{out_of_fold_scores}}) GROUP BY band
)
WINDOW riskier AS (ORDER BY band DESC)
