SELECT
    turbine_id,
    position,
    feature,
    kind,
    coalesce(served_values.feature_value, 0) AS feature_value,
    served_values.feature_value IS NULL AS is_missing
FROM served_values
JOIN feature_names USING (feature)
WHERE turbine_id IN (SELECT turbine_id FROM monitored_turbines)
