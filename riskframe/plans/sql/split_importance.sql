WITH features AS (
    SELECT feature FROM ({{application_numbers}})
    UNION SELECT unnest(['days_employed_percent', 'income_credit_percent', 'income_per_person',
        'annuity_income_percent', 'payment_rate', 'ext_sources_prod', 'ext_sources_mean', 'ext_sources_std'])
    UNION SELECT column_name || '_' || unnest([coalesce(category, 'nan'), 'nan']) FROM ({{application_texts}})
    UNION SELECT feature FROM model_nodes WHERE NOT is_leaf
)
SELECT fold, feature, count(node_id) AS importance
FROM (SELECT feature, unnest((SELECT list(DISTINCT fold) FROM model_nodes)) AS fold FROM features)
LEFT JOIN (FROM model_nodes WHERE NOT is_leaf) USING (fold, feature)
GROUP BY fold, feature
