-- The well-formed events, with their times in UTC and `nan` as null.
SELECT
    message_id,
    received_at,
    try_cast(regexp_extract(event_time, '\d{4}-.{14}(\.\d+)?') AS TIMESTAMP) - to_minutes(coalesce(
        if(regexp_extract(event_time, '([+-])\d\d:\d\d *$', 1) = '-', -1, 1)
        * (try_cast(regexp_extract(event_time, '[+-](\d\d):\d\d *$', 1) AS INTEGER) * 60
           + try_cast(regexp_extract(event_time, '[+-]\d\d:(\d\d) *$', 1) AS INTEGER)), 0
    )) AS event_time,
    try_cast(turbine_id AS BIGINT) AS turbine_id,
    nullif(try_cast(COLUMNS(* EXCLUDE (message_id, received_at, event_time, turbine_id)) AS DOUBLE),
           'nan'::DOUBLE)
FROM sensor_stream
WHERE message_id NOT IN (SELECT message_id FROM message_fields WHERE NOT is_good)
