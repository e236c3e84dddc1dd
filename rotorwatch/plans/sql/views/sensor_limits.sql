-- The sensors in table order, with their inclusive allowed ranges.
SELECT * FROM (VALUES
    (1, 'rotor_speed_rpm', 0, 50),
    (2, 'wind_speed_mps', 0, 40),
    (3, 'power_output_kw', 0, 3000),
    (4, 'gearbox_oil_temp_c', 0, 150),
    (5, 'generator_bearing_temp_c', 0, 150),
    (6, 'vibration_level_mmps', 0, 20),
    (7, 'ambient_temp_c', -30, 60),
    (8, 'humidity_pct', 0, 100)
) AS limits (sensor_no, sensor, low, high)
