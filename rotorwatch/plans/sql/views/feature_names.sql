-- The 13 features in model order.
SELECT sensor_no AS position, sensor AS feature, 'sensor' AS kind FROM sensor_limits
UNION ALL
SELECT *, 'indicator' FROM (VALUES
    (9, 'thermal_imbalance'),
    (10, 'power_efficiency'),
    (11, 'thermal_stress'),
    (12, 'vibration_per_rpm'),
    (13, 'heat_humidity_index')
)
