SELECT min(message_id) AS message_id, unnest(reading)
FROM (
    SELECT message_id, struct_pack(*COLUMNS(* EXCLUDE (message_id, received_at))) AS reading
    FROM typed_events
)
ANTI JOIN (SELECT struct_pack(*COLUMNS(*)) AS known FROM lake_readings)
    ON reading IS NOT DISTINCT FROM known
GROUP BY reading
