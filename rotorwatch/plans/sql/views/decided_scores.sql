-- The valid scores, with the cascade's rule and decision and the likeliest class.
SELECT
    *,
    prob_suggested + prob_urgent AS risk,
    CASE WHEN prob_urgent >= 20e-2 THEN 1
         WHEN prob_suggested >= 25e-2 THEN 2
         WHEN risk >= 35e-2 THEN 3
         ELSE 4 END AS rule_id,
    [2, 1, 1, 0][rule_id] AS decision,
    list_position([prob_normal, prob_suggested, prob_urgent],
                  greatest(prob_normal, prob_suggested, prob_urgent)) - 1 AS likeliest
FROM class_scores
WHERE prob_normal BETWEEN 0 AND 1 AND prob_suggested BETWEEN 0 AND 1 AND prob_urgent BETWEEN 0 AND 1
    AND abs(prob_normal + prob_suggested + prob_urgent - 1) <= 5e-2
