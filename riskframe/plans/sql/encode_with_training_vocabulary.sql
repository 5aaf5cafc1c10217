WITH texts AS ({{application_texts}}), vocabulary AS (
    SELECT column_name, category FROM texts WHERE origin = 'application_train'
    UNION
    SELECT column_name, NULL FROM texts
)
SELECT sk_id_curr, column_name || '_' || coalesce(vocabulary.category, 'nan') AS indicator,
    (texts.category IS NOT DISTINCT FROM vocabulary.category)::INT AS value
FROM texts JOIN vocabulary USING (column_name)
WHERE origin = 'application_test'
