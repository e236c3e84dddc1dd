SELECT
    turbine_id,
    online.event_time AS online_time,
    max(lake.event_time) AS lake_time,
    CASE WHEN online_time IS NULL THEN 'missing_online'
         WHEN lake_time IS NULL THEN 'no_readings'
         WHEN lake_time > online_time THEN 'stale'
         ELSE 'current' END AS state,
    count(*) FILTER (online.event_time IS NULL OR lake.event_time > online.event_time)
        AS unpushed_rows
FROM online_store AS online
FULL JOIN (
    SELECT * FROM sensor_telemetry WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
) AS lake USING (turbine_id)
GROUP BY turbine_id, online.event_time
