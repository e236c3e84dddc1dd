WITH settings AS (
    SELECT
        (10 + setting // 25 * 5)::INTEGER AS urgent_pct,
        (15 + setting // 5 % 5 * 5)::INTEGER AS suggested_pct,
        (25 + setting % 5 * 5)::INTEGER AS cumulated_pct,
        setting
    FROM range(125) AS numbers (setting)
),
tried AS (
    SELECT
        *,
        CASE WHEN prob_urgent >= urgent_pct / 100 THEN 2
             WHEN prob_suggested >= suggested_pct / 100 OR risk >= cumulated_pct / 100 THEN 1
             ELSE 0 END AS alert
    FROM settings
    LEFT JOIN (SELECT *, unnest(range(125)) AS setting FROM decided_scores) USING (setting)
)
SELECT
    urgent_pct,
    suggested_pct,
    cumulated_pct,
    count(*) FILTER (alert = 2) AS urgent_alerts,
    count(*) FILTER (alert = 1) AS suggested_alerts,
    count(*) FILTER (alert > 0 AND inspected_label IN (1, 2)) AS caught,
    count(*) FILTER (alert = 0 AND inspected_label IN (1, 2)) AS missed,
    count(*) FILTER (alert > 0 AND inspected_label = 0) AS false_alarms
FROM tried
GROUP BY urgent_pct, suggested_pct, cumulated_pct
