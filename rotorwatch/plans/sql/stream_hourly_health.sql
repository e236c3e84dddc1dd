SELECT
    turbine_id,
    date_trunc('hour', event_time) AS hour_start,
    count(*) AS readings,
    count(*) FILTER (date_trunc('hour', received_at) > event_time) AS late_readings,
    round(avg(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_oil_temp_c,
    round(avg(generator_bearing_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_bearing_temp_c,
    round(avg(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS avg_vibration_mmps,
    round(max(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS max_vibration_mmps
FROM typed_events
GROUP BY turbine_id, hour_start
