SELECT
    turbine_id,
    count(DISTINCT turbine_id) AS turbines,
    count(*) AS total_rows,
    count(DISTINCT (turbine_id, event_time)) AS readings,
    min(event_time) AS first_event,
    max(event_time) AS last_event,
    max(created_time) AS last_created
FROM feature_history
GROUP BY ROLLUP (turbine_id)
