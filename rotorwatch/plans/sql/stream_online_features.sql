SELECT
    turbine_id,
    max(event_time) AS event_time,
    any_value(COLUMNS(* EXCLUDE (message_id, received_at, event_time, turbine_id))
              ORDER BY event_time DESC, message_id DESC)
FROM event_features
GROUP BY turbine_id
