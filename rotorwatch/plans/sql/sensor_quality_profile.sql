SELECT
    turbine_id,
    sensor,
    count(*) AS readings,
    count(*) FILTER (sensor_value IS NULL) AS missing,
    count(*) FILTER (sensor_value < low) AS below,
    count(*) FILTER (sensor_value > high) AS above,
    count(*) FILTER (sensor_value BETWEEN low AND high) AS valid,
    max(event_time) FILTER (sensor_value BETWEEN low AND high) AS last_valid_time
FROM lake_values
WHERE turbine_id IS NOT NULL
GROUP BY turbine_id, sensor
