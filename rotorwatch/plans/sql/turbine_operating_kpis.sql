SELECT
    turbine_id,
    count(*) AS readings,
    round(avg(rotor_speed_rpm)::DECIMAL(38, 6), 2)::DOUBLE AS avg_rotor_rpm,
    round(avg(wind_speed_mps)::DECIMAL(38, 6), 2)::DOUBLE AS avg_wind_mps,
    round(avg(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS avg_power_kw,
    round(max(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS max_power_kw
FROM lake_readings
GROUP BY turbine_id
ORDER BY turbine_id NULLS LAST
