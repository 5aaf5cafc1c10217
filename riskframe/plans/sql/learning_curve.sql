WITH scored AS (
    SELECT {fold: fold, split: split, round_no: round_no} AS part,
        CASE WHEN own_fold = (split = 'valid') THEN target END AS target, margin AS risk
    FROM (
        SELECT *, unnest(['train', 'valid']) AS split FROM ({{staged_margins}})
        WHERE round_no % 200 = 0 OR round_no = n_rounds
    )
)
SELECT part.fold, part.split, part.round_no, n_rows, roc_auc FROM ({{curve_areas}})
