WITH binned AS (
    SELECT *, least(floor(10 * (sensor_value - low) / (high - low)), 9) AS bin
    FROM (
        SELECT * FROM (
            SELECT true AS in_lake, * EXCLUDE (event_time, turbine_id) FROM sensor_telemetry
            UNION ALL
            SELECT false, * EXCLUDE (row_id, turbine_id, maintenance_label) FROM train_readings
        )
        UNPIVOT (sensor_value FOR sensor IN (COLUMNS(* EXCLUDE (in_lake))))
    )
    JOIN sensor_limits USING (sensor)
    WHERE sensor_value BETWEEN low AND high
),
bins AS (
    SELECT
        sensor,
        count(*) FILTER (NOT in_lake) AS train_count,
        count(*) FILTER (in_lake) AS lake_count,
        sum(sensor_value) FILTER (NOT in_lake) AS train_sum,
        sum(sensor_value) FILTER (in_lake) AS lake_sum,
        (train_count + 1) / (sum(train_count) OVER (PARTITION BY sensor) + 10) AS train_share,
        (lake_count + 1) / (sum(lake_count) OVER (PARTITION BY sensor) + 10) AS lake_share
    FROM (SELECT sensor, unnest(range(10)) AS bin FROM sensor_limits)
    LEFT JOIN binned USING (sensor, bin)
    GROUP BY sensor, bin
)
SELECT
    sensor,
    sum(train_count)::BIGINT AS train_values,
    sum(lake_count)::BIGINT AS lake_values,
    sum(train_sum) / train_values AS train_mean,
    sum(lake_sum) / lake_values AS lake_mean,
    sum((lake_share - train_share) * ln(lake_share / train_share)) AS stability_index
FROM bins
GROUP BY sensor
