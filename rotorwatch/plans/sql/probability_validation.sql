SELECT
    score_id,
    CASE WHEN bad_column IS NOT NULL THEN 'range'
         WHEN abs(total - 1) > 5e-2 THEN 'sum'
         ELSE 'valid' END AS outcome,
    bad_column,
    total
FROM (
    SELECT
        score_id,
        CASE WHEN coalesce(prob_normal, -1) NOT BETWEEN 0 AND 1 THEN 'prob_normal'
             WHEN coalesce(prob_suggested, -1) NOT BETWEEN 0 AND 1 THEN 'prob_suggested'
             WHEN coalesce(prob_urgent, -1) NOT BETWEEN 0 AND 1 THEN 'prob_urgent'
        END AS bad_column,
        if(bad_column IS NULL, prob_normal + prob_suggested + prob_urgent, NULL) AS total
    FROM class_scores
)
