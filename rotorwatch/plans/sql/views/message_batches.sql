-- The batch of 50 consecutive messages that each message falls in.
SELECT message_id, (row_number() OVER (ORDER BY message_id) - 1) // 50 + 1 AS batch_no
FROM sensor_stream
