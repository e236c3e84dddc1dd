SELECT
    score_id,
    unnest([0, 1, 2]) AS class_label,
    turbine_id,
    unnest(['normal', 'maintenance_suggested', 'urgent']) AS class_name,
    (round(unnest([prob_normal, prob_suggested, prob_urgent])::VARCHAR::DECIMAL(38, 30), 4)
        * 100)::DOUBLE AS probability_pct,
    unnest([NULL, 25, 20]) AS threshold_pct
FROM decided_scores
