-- One point per part and distinct risk of an enclosing table scored (part, target, risk).
SELECT *, tp / (tp + fp) AS precision, tp / nullif(max(tp) OVER (PARTITION BY part), 0) AS recall
FROM (
    SELECT part, risk, row_number() OVER falling AS point,
        sum(count(*) FILTER (target = 1)) OVER falling::BIGINT AS tp,
        sum(count(*) FILTER (target = 0)) OVER falling::BIGINT AS fp
    FROM scored
    WHERE target IS NOT NULL AND risk IS NOT NULL
    GROUP BY part, risk
    WINDOW falling AS (PARTITION BY part ORDER BY risk DESC)
)
