SELECT
    turbine_id,
    count(*) FILTER (is_old) AS rows_before,
    count(*) AS rows_after,
    min(event_time) AS first_event,
    max(event_time) AS last_event,
    count(power_output_kw) AS power_values
FROM (
    SELECT turbine_id, event_time, power_output_kw, true AS is_old FROM lake_readings
    UNION ALL
    SELECT turbine_id, event_time, power_output_kw, false FROM typed_events
)
GROUP BY turbine_id
