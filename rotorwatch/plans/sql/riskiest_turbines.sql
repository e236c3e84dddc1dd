SELECT
    score_date,
    (row_number() OVER (PARTITION BY score_date ORDER BY avg_risk_pct DESC, turbine_id))::INTEGER
        AS risk_rank,
    * EXCLUDE (score_date)
FROM (
    SELECT
        scored_at::DATE AS score_date,
        turbine_id,
        count(*) AS scores,
        count(*) FILTER (rule_id = 1) AS urgent_scores,
        round(avg(risk * 100)::DECIMAL(38, 6), 2)::DOUBLE AS avg_risk_pct
    FROM decided_scores
    WHERE turbine_id IN (SELECT turbine_id FROM monitored_turbines)
    GROUP BY score_date, turbine_id
)
QUALIFY risk_rank <= 10
