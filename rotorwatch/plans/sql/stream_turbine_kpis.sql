SELECT
    turbine_id,
    count(*) AS readings,
    max(event_time) AS last_event,
    round(avg(rotor_speed_rpm)::DECIMAL(38, 6), 2)::DOUBLE AS avg_rotor_rpm,
    round(avg(wind_speed_mps)::DECIMAL(38, 6), 2)::DOUBLE AS avg_wind_mps,
    round(avg(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS avg_power_kw,
    round(max(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS max_power_kw,
    round(avg(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_oil_temp_c,
    round(max(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS max_vibration_mmps
FROM typed_events
GROUP BY turbine_id
