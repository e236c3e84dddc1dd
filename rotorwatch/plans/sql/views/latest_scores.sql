-- Each turbine's latest valid score.
SELECT * FROM decided_scores
WHERE turbine_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY scored_at DESC, score_id DESC) = 1
