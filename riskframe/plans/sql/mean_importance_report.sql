SELECT feature, row_number() OVER (ORDER BY sum(importance) DESC, feature)::INT AS feature_rank,
    avg(importance) AS importance_mean, stddev_samp(importance) AS importance_std,
    min(importance) AS importance_min, max(importance) AS importance_max
FROM ({{split_importance}})
GROUP BY feature
