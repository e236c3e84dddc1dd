SELECT
    score_id,
    turbine_id,
    scored_at,
    lag(decision) OVER (PARTITION BY turbine_id ORDER BY score_id) AS previous_decision,
    decision
FROM (
    SELECT * FROM decided_scores
    WHERE turbine_id IS NOT NULL
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY turbine_id ORDER BY score_id)
)
QUALIFY decision IS DISTINCT FROM previous_decision
