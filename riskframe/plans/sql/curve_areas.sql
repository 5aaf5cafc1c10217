-- Both areas per part of an enclosing table scored (part, target, risk); ROC-AUC by the rank-sum formula.
SELECT part, coalesce(n_rows, 0) AS n_rows, coalesce(n_positive, 0) AS n_positive, n_positive / n_rows AS base_rate,
    (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n_rows - n_positive), 0) AS roc_auc, pr_auc
FROM (SELECT DISTINCT part FROM scored)
LEFT JOIN (
    SELECT part, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_positive,
        sum(mid_rank) FILTER (target = 1) AS rank_sum
    FROM (
        SELECT part, target,
            rank() OVER (PARTITION BY part ORDER BY risk)
                + (count(*) OVER (PARTITION BY part, risk) - 1) / 2 AS mid_rank
        FROM scored WHERE target IS NOT NULL AND risk IS NOT NULL
    ) GROUP BY part
) USING (part)
LEFT JOIN (
    SELECT part, sum(width * height) AS pr_auc
    FROM (
        SELECT part, recall - lag(recall, 1, 0) OVER along AS width,
            (precision + lag(precision, 1, 1) OVER along) / 2 AS height
        FROM ({{curve_points}}) WINDOW along AS (PARTITION BY part ORDER BY point)
    ) GROUP BY part
) USING (part)
