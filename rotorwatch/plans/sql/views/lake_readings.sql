-- The telemetry, with NaN and infinite sensors as null.
SELECT
    event_time,
    turbine_id,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (event_time, turbine_id)))
         THEN COLUMNS(* EXCLUDE (event_time, turbine_id)) END
FROM sensor_telemetry
