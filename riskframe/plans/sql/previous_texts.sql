-- One row per earlier application and text column.
SELECT sk_id_curr, column_name, category FROM previous_application
UNPIVOT INCLUDE NULLS (category FOR column_name IN ({{previous_text_columns}}))
