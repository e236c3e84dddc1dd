SELECT
    *,
    if(scope = 'lake', readings, NULL) AS file_rows,
    if(scope = 'lake', avg_power_kw, NULL) AS file_avg_power_kw
FROM (
    SELECT
        if(grouping(turbine_id) = 1, 'lake', 'turbine') AS scope,
        turbine_id,
        count(*) AS readings,
        count(DISTINCT turbine_id) AS turbines,
        min(event_time) AS first_event,
        max(event_time) AS last_event,
        round(avg(rotor_speed_rpm)::DECIMAL(38, 6), 2)::DOUBLE AS avg_rotor_rpm,
        round(avg(wind_speed_mps)::DECIMAL(38, 6), 2)::DOUBLE AS avg_wind_mps,
        round(avg(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS avg_power_kw,
        round(max(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS max_power_kw,
        round(avg(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_oil_temp_c,
        round(max(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS max_oil_temp_c,
        round(avg(generator_bearing_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_bearing_temp_c,
        round(avg(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS avg_vibration_mmps,
        round(max(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS max_vibration_mmps
    FROM (
        SELECT * FROM lake_readings
        UNION
        SELECT * EXCLUDE (message_id, received_at) FROM typed_events
    )
    GROUP BY GROUPING SETS ((turbine_id), ())
)
