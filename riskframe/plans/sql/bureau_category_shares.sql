WITH texts AS ({{bureau_texts}}), vocabulary AS (
    SELECT column_name, category FROM texts UNION SELECT column_name, NULL FROM texts
)
SELECT sk_id_curr, 'bureau_' || column_name || '_' || coalesce(vocabulary.category, 'nan') || '_mean' AS feature,
    avg((texts.category IS NOT DISTINCT FROM vocabulary.category)::INT) AS value
FROM texts JOIN vocabulary USING (column_name)
GROUP BY ALL
