WITH pairs AS (
    SELECT
        unnest(range(9, 14)) AS position,
        unnest([thermal_imbalance, power_efficiency, thermal_stress, vibration_per_rpm,
                heat_humidity_index]) AS training,
        unnest([gearbox_oil_temp_c - generator_bearing_temp_c,
                power_output_kw / nullif(rotor_speed_rpm + 1e-5, 0),
                gearbox_oil_temp_c - ambient_temp_c,
                vibration_level_mmps / nullif(rotor_speed_rpm + 1e-5, 0),
                ambient_temp_c * (humidity_pct / 100)]) AS serving
    FROM training_features
)
SELECT
    feature,
    count(training - serving) AS compared_rows,
    count(*) FILTER ((training IS NULL) != (serving IS NULL)) AS one_sided_rows,
    count(*) FILTER (abs(training - serving) > 1e-9) AS differing_rows,
    avg(abs(training - serving)) AS mean_abs_diff,
    max(abs(training - serving)) AS max_abs_diff
FROM feature_names
LEFT JOIN pairs USING (position)
WHERE kind = 'indicator'
GROUP BY feature
