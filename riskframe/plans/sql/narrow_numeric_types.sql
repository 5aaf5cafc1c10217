WITH cells AS (
    SELECT * FROM ({{source_numbers}}) WHERE table_name IN ('application_train', 'bureau', 'installments_payments')
    UNION ALL
    SELECT 'installments_payments', 'payment_perc', payment_perc FROM ({{measured_payments}})
), ranges AS (
    SELECT table_name, column_name, min(value) AS min_value, max(value) AS max_value FROM cells GROUP BY ALL
)
SELECT table_name, column_name, min_value, max_value,
    CASE
        WHEN data_type IN ('INTEGER', 'BIGINT') THEN CASE
            WHEN min_value > -128 AND max_value < 127 THEN 'TINYINT'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'SMALLINT'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'INT'
            ELSE 'BIGINT' END
        WHEN min_value > -3.4028234663852886e38 AND max_value < 3.4028234663852886e38 THEN 'FLOAT'
        ELSE 'DOUBLE'
    END AS narrow_type
FROM ranges LEFT JOIN information_schema.columns USING (table_name, column_name)
