SELECT
    turbine_id,
    max(event_time) AS event_time,
    arg_max(COLUMNS(* EXCLUDE (event_time, turbine_id)),
            row(event_time, COLUMNS(* EXCLUDE (event_time, turbine_id))))
FROM lake_features
WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY turbine_id
