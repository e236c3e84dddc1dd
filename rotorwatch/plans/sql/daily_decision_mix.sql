WITH fired AS (
    SELECT scored_at::DATE AS score_date, turbine_id, coalesce(rule_id, 0) AS rule_id, score_id
    FROM class_scores
    LEFT JOIN (SELECT score_id, rule_id FROM decided_scores) USING (score_id)
)
SELECT
    score_date,
    rule_id,
    count(score_id) AS scores,
    count(DISTINCT turbine_id) AS turbines,
    100e0 * scores / sum(scores) OVER (PARTITION BY score_date) AS share_pct
FROM (SELECT DISTINCT score_date, unnest([0, 1, 2, 3, 4]) AS rule_id FROM fired)
LEFT JOIN fired USING (score_date, rule_id)
GROUP BY score_date, rule_id
