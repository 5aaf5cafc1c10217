WITH candidates AS (
    SELECT *, unnest(range(10, 101, 10))::INT AS recall_goal_pct
    FROM (SELECT *, max(tp) OVER () - tp AS fn, max(fp) OVER () - fp AS tn FROM ({{out_of_fold_pr_curve}}))
)
SELECT recall_goal_pct, threshold, tp, fp, fn, tn, precision, recall
FROM candidates
WHERE tp > 0 AND 100 * tp >= recall_goal_pct * (tp + fn)
QUALIFY point = min(point) OVER (PARTITION BY recall_goal_pct)
