WITH scored AS (
    SELECT {column_name: column_name, category: coalesce(category, 'nan')} AS part, target, margin AS risk, score
    FROM ({{out_of_fold_scores}}) JOIN ({{application_texts}}) USING (sk_id_curr, target)
    WHERE column_name IN ('name_contract_type', 'name_income_type', 'organization_type')
)
SELECT part.column_name, part.category, n_rows, base_rate, mean_score, roc_auc, pr_auc
FROM ({{curve_areas}}) JOIN (SELECT part, avg(score) AS mean_score FROM scored GROUP BY part) USING (part)
