-- Every application's margin after each tree of each saved model, found by walking the node table.
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT sk_id_curr, feature, value FROM ({{application_numbers}})
    UNION ALL
    SELECT sk_id_curr, feature, value FROM ({{application_ratios}})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('_percent$|_per_person$|_rate$|^ext_sources_')))
    UNION ALL
    SELECT sk_id_curr, feature, (feature = column_name || '_' || coalesce(category, 'nan'))::DOUBLE
    FROM ({{application_texts}}) JOIN (SELECT DISTINCT feature FROM model_nodes)
    ON starts_with(feature, column_name || '_')
), walk AS (
    SELECT sk_id_curr, target,
        unnest((SELECT list({fold: fold, tree_no: tree_no, node_no: 0}) FROM model_nodes WHERE node_no = 0),
            recursive := true)
    FROM ({{applications}})
    UNION ALL
    SELECT sk_id_curr, target, fold, tree_no,
        CASE WHEN coalesce(value <= threshold, missing_left) THEN left_no ELSE right_no END
    FROM walk JOIN model_nodes USING (fold, tree_no, node_no) JOIN inputs USING (sk_id_curr, feature)
    WHERE NOT is_leaf
)
SELECT sk_id_curr, target, fold, fold = sk_id_curr % 5 + 1 AS own_fold, tree_no AS round_no,
    max(tree_no) OVER (PARTITION BY sk_id_curr, fold) AS n_rounds,
    sum(leaf_value) OVER (PARTITION BY sk_id_curr, fold ORDER BY tree_no) AS margin
FROM walk JOIN model_nodes USING (fold, tree_no, node_no)
WHERE is_leaf
