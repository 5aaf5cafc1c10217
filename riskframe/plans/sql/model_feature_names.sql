WITH features AS (
    SELECT DISTINCT feature FROM ({{application_numbers}})
    UNION ALL
    SELECT CASE source WHEN 'application' THEN indicator WHEN 'bureau' THEN 'bureau_' || indicator || '_mean'
        ELSE 'prev_' || indicator || '_mean' END
    FROM ({{category_vocabulary}}) WHERE source != 'bureau_balance'
), cleaned AS (
    SELECT feature, regexp_replace(feature, '[ :,=''"()\[\]{}]+', '_', 'g') AS clean_name FROM features
), counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY translate(clean_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )::INT - 1 AS n_clashes
    FROM cleaned
)
SELECT *, CASE WHEN n_clashes = 0 THEN clean_name ELSE clean_name || '_' || md5(feature)[:12] END AS model_name
FROM counted
