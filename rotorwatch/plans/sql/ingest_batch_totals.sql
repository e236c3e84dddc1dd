SELECT
    batch_no,
    min(message_batches.message_id) AS first_message_id,
    max(message_batches.message_id) AS last_message_id,
    count(*) AS events,
    count(turbine_id) AS persisted,
    (sum(count(turbine_id)) OVER (ORDER BY batch_no))::BIGINT AS total_persisted
FROM message_batches
LEFT JOIN typed_events USING (message_id)
GROUP BY batch_no
