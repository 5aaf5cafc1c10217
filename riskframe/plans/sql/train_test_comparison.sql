WITH texts AS ({{application_texts}}), vocabulary AS (
    SELECT column_name, category FROM texts UNION SELECT column_name, NULL FROM texts
), cells AS (
    SELECT origin = 'application_train' AS in_train, feature, value FROM ({{application_numbers}})
    UNION ALL
    SELECT origin = 'application_train', column_name || '_' || coalesce(vocabulary.category, 'nan'),
        (texts.category IS NOT DISTINCT FROM vocabulary.category)::DOUBLE
    FROM texts JOIN vocabulary USING (column_name)
)
SELECT feature,
    count(value) FILTER (in_train) AS train_count, avg(value) FILTER (in_train) AS train_mean,
    var_samp(value) FILTER (in_train) AS train_var,
    count(value) FILTER (NOT in_train) AS test_count, avg(value) FILTER (NOT in_train) AS test_mean,
    var_samp(value) FILTER (NOT in_train) AS test_var
FROM cells
GROUP BY feature
