-- The best round is the first that beats all earlier ones and that none of the next 200 beats.
WITH scored AS (
    SELECT {fold: fold, round_no: round_no, n_rounds: n_rounds} AS part,
        CASE WHEN own_fold THEN target END AS target, margin AS risk
    FROM ({{staged_margins}})
), candidates AS (
    SELECT part.fold, part.n_rounds, roc_auc,
        CASE WHEN roc_auc IS NULL THEN part.n_rounds ELSE part.round_no END AS round_no
    FROM ({{curve_areas}})
    WINDOW rounds AS (PARTITION BY part.fold ORDER BY part.round_no)
    QUALIFY roc_auc IS NULL OR (
        roc_auc > coalesce(max(roc_auc) OVER (rounds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
        AND roc_auc = max(roc_auc) OVER (rounds ROWS BETWEEN CURRENT ROW AND 200 FOLLOWING)
    )
)
SELECT fold, n_rounds, min(round_no) AS best_round, arg_min(roc_auc, round_no) AS best_auc,
    least(min(round_no) + 200, n_rounds) AS stop_round
FROM candidates
GROUP BY fold, n_rounds
