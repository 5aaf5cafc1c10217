-- The bureau table with NULL for NaN.
SELECT sk_id_bureau, sk_id_curr, credit_active, days_credit, credit_day_overdue, days_credit_update,
    if(isnan(COLUMNS('^amt_|enddate')), NULL, COLUMNS('^amt_|enddate'))
FROM bureau
