SELECT
    turbine_id,
    round(avg(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_oil_temp_c,
    round(max(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS max_oil_temp_c,
    round(avg(generator_bearing_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_bearing_temp_c,
    round(avg(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS avg_vibration_mmps,
    round(max(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS max_vibration_mmps
FROM lake_readings
GROUP BY turbine_id
ORDER BY turbine_id NULLS LAST
