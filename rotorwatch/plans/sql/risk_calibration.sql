SELECT
    least(floor(risk * 10) * 10, 90)::INTEGER AS risk_from_pct,
    count(*) AS scores,
    100 * sum(risk) / scores AS predicted_fault_pct,
    100 * count(*) FILTER (inspected_label > 0) / scores AS found_fault_pct,
    100 * sum(prob_urgent) / scores AS predicted_urgent_pct,
    100 * count(*) FILTER (inspected_label = 2) / scores AS found_urgent_pct
FROM decided_scores
WHERE inspected_label IN (0, 1, 2)
GROUP BY risk_from_pct
