-- The evaluation file without its label, with NaN and infinite sensors as null.
SELECT
    row_id,
    turbine_id,
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, turbine_id, maintenance_label)))
         THEN COLUMNS(* EXCLUDE (row_id, turbine_id, maintenance_label)) END
FROM test_readings
