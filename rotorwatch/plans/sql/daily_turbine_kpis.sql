SELECT
    event_date,
    turbine_id,
    count(*) AS readings,
    round(avg(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS avg_power_kw,
    round(max(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS max_power_kw,
    round(avg(gearbox_oil_temp_c)::DECIMAL(38, 6), 2)::DOUBLE AS avg_oil_temp_c,
    round(max(vibration_level_mmps)::DECIMAL(38, 6), 2)::DOUBLE AS max_vibration_mmps
FROM (SELECT DISTINCT event_time::DATE AS event_date, * FROM lake_readings)
WHERE event_time IS NOT NULL AND turbine_id IS NOT NULL
GROUP BY GROUPING SETS ((event_date, turbine_id), (event_date))
