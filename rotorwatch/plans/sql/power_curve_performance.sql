SELECT
    turbine_id,
    count(*) AS readings,
    avg(power_output_kw) AS avg_power_kw,
    avg(expected) AS expected_power_kw,
    avg_power_kw / nullif(expected_power_kw, 0) AS performance_ratio
FROM (
    SELECT *, avg(power_output_kw) OVER (PARTITION BY floor(wind_speed_mps)) AS expected
    FROM lake_readings
    WHERE turbine_id IS NOT NULL
        AND wind_speed_mps BETWEEN 0 AND 40
        AND power_output_kw BETWEEN 0 AND 3000
)
GROUP BY turbine_id
