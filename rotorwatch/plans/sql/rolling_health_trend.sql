SELECT DISTINCT ON (turbine_id, event_time)
    turbine_id,
    event_time,
    count(*) OVER last_day AS readings,
    round((avg(vibration_level_mmps) OVER last_day)::DECIMAL(38, 6), 2)::DOUBLE
        AS avg_vibration_mmps,
    round((avg(thermal_imbalance) OVER last_day)::DECIMAL(38, 6), 2)::DOUBLE
        AS avg_thermal_imbalance,
    round((max(gearbox_oil_temp_c) OVER last_day)::DECIMAL(38, 6), 2)::DOUBLE AS max_oil_temp_c
FROM lake_features
WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
WINDOW last_day AS (
    PARTITION BY turbine_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
