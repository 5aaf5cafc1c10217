-- Both application tables, with the name of each row's table.
SELECT 'application_train' AS origin, * FROM application_train
UNION ALL BY NAME
SELECT 'application_test' AS origin, * FROM application_test
