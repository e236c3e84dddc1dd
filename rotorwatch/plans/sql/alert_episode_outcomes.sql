SELECT
    turbine_id,
    first(score_id ORDER BY scored_at, score_id) AS first_score_id,
    min(scored_at) AS started_at,
    count(*) FILTER (inspected_label BETWEEN 0 AND 2) AS inspections,
    min(scored_at) FILTER (inspected_label BETWEEN 1 AND 2) AS confirmed_at,
    CASE WHEN inspections = 0 THEN 'not_inspected'
         WHEN confirmed_at IS NULL THEN 'false_alarm'
         ELSE 'confirmed' END AS outcome,
    epoch_us(confirmed_at) - epoch_us(started_at) AS warning_us
FROM alert_runs
WHERE decision > 0
GROUP BY turbine_id, run
