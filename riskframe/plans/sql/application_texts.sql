-- One row per application and text column.
SELECT * FROM (SELECT sk_id_curr, origin, target, {{application_text_columns}} FROM ({{applications}}))
UNPIVOT INCLUDE NULLS (category FOR column_name IN ({{application_text_columns}}))
