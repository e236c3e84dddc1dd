-- The training file with the training indicators.
SELECT
    * EXCLUDE (maintenance_label),
    gearbox_oil_temp_c - generator_bearing_temp_c AS thermal_imbalance,
    power_output_kw / nullif(rotor_speed_rpm + 1e-3, 0) AS power_efficiency,
    gearbox_oil_temp_c + generator_bearing_temp_c AS thermal_stress,
    vibration_level_mmps / nullif(rotor_speed_rpm + 1e-3, 0) AS vibration_per_rpm,
    gearbox_oil_temp_c * humidity_pct / 100 AS heat_humidity_index,
    maintenance_label
FROM (
    SELECT
        row_id,
        maintenance_label,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, turbine_id, maintenance_label)))
             THEN COLUMNS(* EXCLUDE (row_id, turbine_id, maintenance_label)) END
    FROM train_readings
)
