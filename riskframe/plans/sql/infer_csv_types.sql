WITH lines AS ({{delivered_fields}}), header AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position,
        unnest(fields) AS column_name
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT header.file_name, position, column_name, line_id, fields[position] AS value
    FROM header LEFT JOIN lines ON lines.file_name = header.file_name AND is_record AND len(fields) <= width
)
SELECT file_name, position, column_name,
    CASE
        WHEN count(*) FILTER (regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
            = count(*) THEN 'BIGINT'
        WHEN count(*) FILTER (regexp_full_match(value, '-?(inf|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?)'))
            = count(value) THEN 'DOUBLE'
        ELSE 'STRING'
    END AS inferred_type,
    count(line_id) AS n_records, count(line_id) - count(value) AS n_missing
FROM cells
GROUP BY file_name, position, column_name
