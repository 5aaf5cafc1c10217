SELECT sk_id_curr,
    coalesce(deviation, avg(deviation) FILTER (target IS NOT NULL) OVER ()) AS ext_sources_std,
    deviation IS NULL AS imputed
FROM ({{application_ratios}})
