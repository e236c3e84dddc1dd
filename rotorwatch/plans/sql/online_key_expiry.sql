SELECT
    turbine_id,
    event_time,
    event_time + INTERVAL 30 DAY AS expires_at,
    expires_at < TIMESTAMP '2026-06-01' AS expired
FROM online_store
