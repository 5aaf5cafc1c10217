-- The derived figures of each application, before any gap is filled. DuckDB divides by the IEEE rules.
WITH outside AS (
    SELECT sk_id_curr, avg(value) AS ext_sources_mean, stddev_samp(value) AS deviation
    FROM ({{application_numbers}})
    WHERE feature IN ('ext_source_1', 'ext_source_2', 'ext_source_3')
    GROUP BY sk_id_curr
)
SELECT sk_id_curr, origin, target, nullif(days_employed, 365243) AS days_employed,
    nullif(nullif(days_employed, 365243)::DOUBLE / days_birth, 'NaN') AS days_employed_percent,
    nullif(amt_income_total / amt_credit, 'NaN') AS income_credit_percent,
    nullif(amt_income_total / cnt_fam_members, 'NaN') AS income_per_person,
    nullif(amt_annuity / amt_income_total, 'NaN') AS annuity_income_percent,
    nullif(amt_annuity / amt_credit, 'NaN') AS payment_rate,
    coalesce(if(isnan(ext_source_1), NULL, ext_source_1), 1)
        * coalesce(if(isnan(ext_source_2), NULL, ext_source_2), 1)
        * coalesce(if(isnan(ext_source_3), NULL, ext_source_3), 1) AS ext_sources_prod,
    ext_sources_mean, deviation
FROM ({{applications}}) JOIN outside USING (sk_id_curr)
