SELECT line_id,
    TRY_CAST(fields[1] AS BIGINT) AS sk_id_bureau,
    TRY_CAST(fields[2] AS BIGINT) AS sk_id_curr,
    fields[3] AS credit_active,
    fields[4] AS credit_currency,
    TRY_CAST(fields[5] AS INT) AS days_credit,
    TRY_CAST(fields[6] AS INT) AS credit_day_overdue,
    TRY_CAST(fields[7] AS DOUBLE) AS days_credit_enddate,
    TRY_CAST(fields[8] AS DOUBLE) AS days_enddate_fact,
    TRY_CAST(fields[9] AS DOUBLE) AS amt_credit_max_overdue,
    TRY_CAST(fields[10] AS DOUBLE) AS amt_credit_sum,
    TRY_CAST(fields[11] AS DOUBLE) AS amt_credit_sum_debt,
    TRY_CAST(fields[12] AS DOUBLE) AS amt_credit_sum_limit,
    TRY_CAST(fields[13] AS DOUBLE) AS amt_credit_sum_overdue,
    fields[14] AS credit_type,
    TRY_CAST(fields[15] AS INT) AS days_credit_update
FROM ({{delivered_fields}})
WHERE is_record AND len(fields) <= 15 AND fields[1] IS NOT NULL AND fields[2] IS NOT NULL
    AND len([id FOR id IN fields[1:2]
             IF NOT regexp_full_match(id, '-?[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL]) = 0
    AND len([days FOR days IN [fields[5], fields[6], fields[15]]
             IF days IS NOT NULL AND (NOT regexp_full_match(days, '-?[0-9]+') OR TRY_CAST(days AS INT) IS NULL)]) = 0
    AND len([amount FOR amount IN fields[7:13]
             IF NOT regexp_full_match(amount, '-?(inf|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?)')]) = 0
