WITH applicants AS (SELECT sk_id_curr FROM ({{applications}})), cells AS (
    SELECT feature, CASE WHEN sk_id_curr IN (FROM applicants) THEN value END AS value FROM ({{matrix_cells}})
)
SELECT feature, (SELECT count(*) FROM applicants) AS n_rows,
    (SELECT count(*) FROM applicants) - count(value) AS n_missing,
    count(*) FILTER (isinf(value)) AS n_infinite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM cells
GROUP BY feature
