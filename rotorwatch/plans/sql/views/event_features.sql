-- The well-formed events with the serving indicators.
SELECT
    *,
    gearbox_oil_temp_c - generator_bearing_temp_c AS thermal_imbalance,
    power_output_kw / nullif(rotor_speed_rpm + 1e-5, 0) AS power_efficiency,
    gearbox_oil_temp_c - ambient_temp_c AS thermal_stress,
    vibration_level_mmps / nullif(rotor_speed_rpm + 1e-5, 0) AS vibration_per_rpm,
    ambient_temp_c * (humidity_pct / 100) AS heat_humidity_index
FROM typed_events
