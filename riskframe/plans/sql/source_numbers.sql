-- One row per numeric cell of the six source tables.
SELECT 'application_train' AS table_name, column_name, if(isnan(cell), NULL, cell) AS value
FROM (SELECT COLUMNS(* EXCLUDE ({{application_text_columns}}))::DOUBLE FROM application_train)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'application_test' AS table_name, column_name, if(isnan(cell), NULL, cell) AS value
FROM (SELECT COLUMNS(* EXCLUDE ({{application_text_columns}}))::DOUBLE FROM application_test)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bureau' AS table_name, column_name, if(isnan(cell), NULL, cell) AS value
FROM (SELECT COLUMNS(* EXCLUDE (credit_active, credit_currency, credit_type))::DOUBLE FROM bureau)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bureau_balance' AS table_name, column_name, if(isnan(cell), NULL, cell) AS value
FROM (SELECT COLUMNS(* EXCLUDE (status))::DOUBLE FROM bureau_balance)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'previous_application' AS table_name, column_name, if(isnan(cell), NULL, cell) AS value
FROM (SELECT COLUMNS(* EXCLUDE ({{previous_text_columns}}))::DOUBLE FROM previous_application)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'installments_payments' AS table_name, column_name, if(isnan(cell), NULL, cell) AS value
FROM (SELECT COLUMNS(*)::DOUBLE FROM installments_payments)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
