SELECT
    request_id,
    asked.position,
    asked.turbine_id,
    feature_ref,
    CASE WHEN known.feature IS NULL THEN 'unknown_feature'
         WHEN served.feature IS NULL THEN 'not_found'
         ELSE 'ok' END AS outcome,
    feature_value
FROM (
    SELECT DISTINCT
        request_id,
        turbine_id,
        generate_subscripts(feature_refs, 1)::INTEGER AS position,
        unnest(feature_refs) AS feature_ref
    FROM lookup_requests
) AS asked
LEFT JOIN feature_names AS known ON feature_ref = 'turbine_features:' || known.feature
LEFT JOIN served_values AS served
    ON served.turbine_id = asked.turbine_id AND served.feature = known.feature
