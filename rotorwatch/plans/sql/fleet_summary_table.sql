SELECT
    turbine_id,
    'Turbine ' || turbine_id AS turbine_name,
    rule_id,
    decision,
    label_name AS status,
    round(rotor_speed_rpm::DECIMAL(38, 6), 2)::VARCHAR AS rotor_text,
    round(power_output_kw::DECIMAL(38, 6), 1)::VARCHAR AS power_text,
    round(thermal_stress::DECIMAL(38, 6), 1)::VARCHAR AS thermal_stress_text,
    round(vibration_level_mmps::DECIMAL(38, 6), 2)::VARCHAR AS vibration_text,
    round(round((risk * 100)::DECIMAL(38, 6), 2), 1) || '%' AS risk_text
FROM online_features
JOIN latest_scores USING (turbine_id)
JOIN class_names ON label = decision
WHERE rotor_speed_rpm IS NOT NULL AND turbine_id IN (SELECT turbine_id FROM monitored_turbines)
