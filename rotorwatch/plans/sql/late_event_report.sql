SELECT
    turbine_id,
    count(*) AS events,
    count(*) FILTER (behind > 0) AS out_of_order,
    max(behind) AS max_behind_us,
    max(epoch_us(received_at) - epoch_us(event_time)) AS max_delay_us,
    last(behind > 0 ORDER BY message_id) AS last_is_stale
FROM (
    SELECT
        *,
        epoch_us(max(event_time) OVER (PARTITION BY turbine_id ORDER BY message_id))
            - epoch_us(event_time) AS behind
    FROM typed_events
)
GROUP BY turbine_id
