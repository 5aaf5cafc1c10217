WITH applicants AS (
    SELECT target, bureau_days_credit_max, bureau_credit_day_overdue_max,
        days_decision_max::DOUBLE AS prev_days_decision_max, refused_share AS prev_refused_share,
        instal_count::DOUBLE AS instal_count, instal_dpd_mean
    FROM application_train
    LEFT JOIN ({{bureau_features}}) USING (sk_id_curr)
    LEFT JOIN ({{stream_previous_decisions}}) USING (sk_id_curr)
    LEFT JOIN ({{installment_features}}) USING (sk_id_curr)
), scored AS (
    FROM applicants UNPIVOT INCLUDE NULLS (risk FOR part IN (COLUMNS(* EXCLUDE (target))))
)
SELECT part AS feature, n_rows, n_positive, roc_auc FROM ({{curve_areas}})
