-- The valid scores of each turbine; consecutive alerts share their `run`.
SELECT
    *,
    lead(scored_at) OVER (PARTITION BY turbine_id ORDER BY scored_at, score_id) AS next_at,
    row_number() OVER (PARTITION BY turbine_id ORDER BY scored_at, score_id)
        - row_number() OVER (PARTITION BY turbine_id, decision > 0 ORDER BY scored_at, score_id)
        AS run
FROM decided_scores
WHERE turbine_id IS NOT NULL
