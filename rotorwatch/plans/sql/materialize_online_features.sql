SELECT DISTINCT ON (turbine_id) turbine_id, * EXCLUDE (turbine_id, created_time)
FROM (
    SELECT 'online' AS source, * FROM online_features
    UNION ALL BY NAME
    SELECT 'offline' AS source, * FROM history_features
    WHERE event_time BETWEEN TIMESTAMP '2026-06-01' - INTERVAL 730 DAY AND TIMESTAMP '2026-06-01'
)
ORDER BY turbine_id, event_time DESC, source = 'online' DESC, created_time DESC
