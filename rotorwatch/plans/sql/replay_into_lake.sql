SELECT
    TIMESTAMP '2026-06-01' + position * INTERVAL 20 MILLISECOND AS event_time,
    * EXCLUDE (position, turn, row_id)
FROM interleaved_readings
