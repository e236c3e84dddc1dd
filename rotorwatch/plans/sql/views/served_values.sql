-- One row per feature of each online row that has a rotor speed.
SELECT *
FROM (SELECT * EXCLUDE (event_time) FROM online_features WHERE rotor_speed_rpm IS NOT NULL)
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (COLUMNS(* EXCLUDE (turbine_id))))
