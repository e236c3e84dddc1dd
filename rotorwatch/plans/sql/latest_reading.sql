SELECT DISTINCT ON (turbine_id) turbine_id, * EXCLUDE (turbine_id)
FROM lake_readings
WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
ORDER BY ALL DESC NULLS LAST
