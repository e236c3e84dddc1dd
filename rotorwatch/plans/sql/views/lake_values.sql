-- One row per reading and sensor, beside that sensor's range.
SELECT *
FROM (
    SELECT * FROM lake_readings
    UNPIVOT INCLUDE NULLS (sensor_value FOR sensor IN (COLUMNS(* EXCLUDE (event_time, turbine_id))))
)
JOIN sensor_limits USING (sensor)
