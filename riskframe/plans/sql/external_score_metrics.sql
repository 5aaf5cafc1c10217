WITH scored AS (
    SELECT feature AS part, target, -value AS risk FROM ({{application_numbers}})
    WHERE starts_with(feature, 'ext_source_')
)
SELECT part AS source, * EXCLUDE (part), pr_auc / base_rate AS lift FROM ({{curve_areas}})
