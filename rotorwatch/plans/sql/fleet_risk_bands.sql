SELECT
    turbine_id,
    score_id,
    ((round(prob_suggested::VARCHAR::DECIMAL(38, 30), 4)
        + round(prob_urgent::VARCHAR::DECIMAL(38, 30), 4)) * 100)::DOUBLE AS gauge_pct,
    CASE WHEN gauge_pct < 35 THEN 'safe' WHEN gauge_pct < 50 THEN 'watch' ELSE 'danger' END
        AS risk_band,
    decision,
    ['#4ade80', '#facc15', '#f87171'][decision + 1] AS colour
FROM latest_scores
