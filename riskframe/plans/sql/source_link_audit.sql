WITH bureau_rows AS (
    SELECT sk_id_bureau, sk_id_curr, credit_active, credit_currency, credit_type, days_credit,
        credit_day_overdue, days_credit_update, if(isnan(COLUMNS('^amt_|enddate')), NULL, COLUMNS('^amt_|enddate'))
    FROM bureau
), payment_rows AS ({{measured_payments}}), children AS (
    SELECT 'bureau' AS child_table, 'application' AS parent_table, sk_id_curr AS link,
        count(*) AS n_rows, count(DISTINCT bureau_rows) AS n_different
    FROM bureau_rows GROUP BY sk_id_curr
    UNION ALL SELECT 'previous_application', 'application', sk_id_curr, count(*), count(DISTINCT sk_id_prev)
    FROM previous_application GROUP BY sk_id_curr
    UNION ALL SELECT 'installments_payments', 'application', sk_id_curr, count(*), count(DISTINCT payment_rows)
    FROM payment_rows GROUP BY sk_id_curr
    UNION ALL SELECT 'bureau_balance', 'bureau', sk_id_bureau, count(*), count(DISTINCT bureau_balance)
    FROM bureau_balance GROUP BY sk_id_bureau
    UNION ALL SELECT 'installments_payments', 'previous_application', sk_id_prev, count(*), count(DISTINCT payment_rows)
    FROM payment_rows GROUP BY sk_id_prev
), links (child_table, parent_table) AS (
    VALUES ('bureau', 'application'), ('previous_application', 'application'),
        ('installments_payments', 'application'), ('bureau_balance', 'bureau'),
        ('installments_payments', 'previous_application')
), parents AS (
    SELECT child_table, parent_table, link, true AS known FROM links JOIN (
        SELECT 'application' AS parent_table, sk_id_curr AS link FROM ({{applications}})
        UNION SELECT 'bureau', sk_id_bureau FROM bureau
        UNION SELECT 'previous_application', sk_id_prev FROM previous_application
    ) USING (parent_table)
)
SELECT child_table, parent_table,
    coalesce(sum(n_rows), 0)::BIGINT AS child_rows,
    coalesce(sum(n_rows - n_different), 0)::BIGINT AS repeated_rows,
    count(n_rows) AS child_keys,
    coalesce(max(n_rows), 0) AS max_rows_per_key,
    coalesce(sum(n_rows) FILTER (known IS NULL), 0)::BIGINT AS orphan_rows,
    count(n_rows) FILTER (known IS NULL) AS orphan_keys,
    count(known) FILTER (n_rows IS NULL) AS childless_keys
FROM links LEFT JOIN (FROM children FULL JOIN parents USING (child_table, parent_table, link))
USING (child_table, parent_table)
GROUP BY child_table, parent_table
