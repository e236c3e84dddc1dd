SELECT
    turbine_id,
    first(score_id ORDER BY scored_at, score_id) AS first_score_id,
    min(scored_at) AS started_at,
    max(scored_at) AS last_alert_at,
    last(next_at ORDER BY scored_at, score_id) AS cleared_at,
    count(*) AS scores,
    max(decision) AS worst_decision,
    max(risk * 100) AS peak_risk_pct
FROM alert_runs
WHERE decision > 0
GROUP BY turbine_id, run
