SELECT
    turbine_id,
    lag(event_time) OVER (PARTITION BY turbine_id ORDER BY event_time) AS gap_start,
    event_time AS gap_end,
    epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM (SELECT DISTINCT turbine_id, event_time FROM sensor_telemetry)
WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY gap_end > gap_start + INTERVAL 12 HOUR
