SELECT
    position,
    'turbine_features:' || feature AS feature_ref,
    'double' AS data_type,
    (SELECT count(*) FROM feature_history) AS offline_rows,
    offline_filled,
    (SELECT count(*) FROM online_store) AS online_rows,
    online_filled
FROM feature_names
JOIN (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM history_features)
    UNPIVOT (offline_filled FOR feature IN (COLUMNS(*)))
) USING (feature)
JOIN (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM online_features)
    UNPIVOT (online_filled FOR feature IN (COLUMNS(*)))
) USING (feature)
