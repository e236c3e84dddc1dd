SELECT DISTINCT ON (request_id)
    request_id,
    request.turbine_id,
    requested_at,
    event_time AS feature_time,
    history.* EXCLUDE (turbine_id, event_time)
FROM (
    SELECT DISTINCT request_id, asked.turbine_id, requested_at, known.event_time AS latest_time
    FROM lookup_requests AS asked
    ASOF LEFT JOIN feature_history AS known
        ON known.turbine_id = asked.turbine_id AND known.event_time <= requested_at
) AS request
LEFT JOIN (SELECT DISTINCT * FROM history_features) AS history
    ON history.turbine_id = request.turbine_id
    AND event_time = latest_time
    AND event_time >= requested_at - INTERVAL 730 DAY
ORDER BY request_id, created_time DESC
