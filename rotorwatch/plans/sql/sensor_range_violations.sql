SELECT
    event_time,
    turbine_id,
    sensor,
    CASE WHEN sensor_value IS NULL THEN 'missing'
         WHEN sensor_value < low THEN 'below'
         WHEN sensor_value > high THEN 'above' END AS reason,
    sensor_value
FROM lake_values
WHERE reason IS NOT NULL
