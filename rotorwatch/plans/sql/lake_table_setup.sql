SELECT
    position,
    column_name,
    data_type,
    (SELECT count(*) FROM sensor_telemetry) AS total_rows,
    filled_rows
FROM (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM lake_readings)
    UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
)
JOIN (
    SELECT sensor_no + 2 AS position, sensor AS column_name, 'double' AS data_type
    FROM sensor_limits
    UNION ALL VALUES (1, 'event_time', 'timestamp_ntz'), (2, 'turbine_id', 'bigint')
) USING (column_name)
