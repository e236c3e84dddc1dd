SELECT DISTINCT ON (turbine_id) *
FROM (
    SELECT
        turbine_id,
        batch_no,
        any_value(COLUMNS(* EXCLUDE (message_id, received_at, event_time, turbine_id, batch_no))
                  ORDER BY event_time DESC, message_id DESC)
    FROM (SELECT * FROM event_features JOIN message_batches USING (message_id))
    GROUP BY turbine_id, batch_no
    UNION ALL BY NAME
    SELECT * EXCLUDE (event_time) FROM online_features
)
ORDER BY turbine_id, batch_no DESC NULLS LAST
