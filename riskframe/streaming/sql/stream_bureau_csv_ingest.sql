SELECT file_name, count(sk_id_bureau) AS n_good, count(*) FILTER (is_record) - count(sk_id_bureau) AS n_bad,
    count(*) FILTER (NOT is_record) AS n_skipped, max(amt_credit_sum) AS amt_credit_sum_max
FROM ({{delivered_fields}}) LEFT JOIN ({{read_bureau_csv}}) USING (line_id)
GROUP BY file_name
