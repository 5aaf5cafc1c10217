WITH scored AS (
    SELECT feature AS part, target, -value AS risk FROM ({{application_numbers}})
    WHERE starts_with(feature, 'ext_source_')
)
SELECT part AS source, point, -risk AS cutoff, tp, fp, precision, recall FROM ({{curve_points}})
UNION ALL
SELECT DISTINCT part, 0, NULL, 0, 0, 1, 0 FROM scored
