-- Every delivered line as a list of unquoted fields, with NULL for missing markers.
SELECT line_id, file_name, line_no, line_no != 1 AND line_text != '' AS is_record,
    [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') THEN field END
     FOR field IN [
        CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END
        FOR raw IN regexp_extract_all(',' || line_text, ',((?:"[^"]*")+|[^,]*)', 1)
    ]] AS fields
FROM bureau_csv
