SELECT feature, fold, importance, importance_mean AS mean_importance, feature_rank
FROM ({{split_importance}}) JOIN ({{mean_importance_report}}) USING (feature)
WHERE feature_rank <= 40 AND importance_max > 0
