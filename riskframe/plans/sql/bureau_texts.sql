-- One row per bureau row and text column.
SELECT sk_id_curr, column_name, category FROM bureau
UNPIVOT INCLUDE NULLS (category FOR column_name IN (credit_active, credit_currency, credit_type))
