SELECT
    turbine_id,
    midnight::DATE AS yield_date,
    sum(held_us)::BIGINT AS observed_us,
    sum(if(power > 0, held_us, 0))::BIGINT AS producing_us,
    sum(power * held_us) / 3600e6 AS energy_kwh
FROM (
    SELECT *,
        epoch_us(least(stop, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(start, midnight)) AS held_us
    FROM (
        SELECT *, unnest(generate_series(start::DATE::TIMESTAMP, stop, INTERVAL 1 DAY)) AS midnight
        FROM (
            SELECT
                turbine_id,
                event_time AS start,
                lead(event_time) OVER (PARTITION BY turbine_id ORDER BY event_time) AS stop,
                max(power_output_kw) AS power
            FROM lake_readings
            WHERE turbine_id IS NOT NULL AND event_time IS NOT NULL
                AND power_output_kw BETWEEN 0 AND 3000
            GROUP BY turbine_id, event_time
        )
        WHERE stop <= start + INTERVAL 12 HOUR
    )
)
WHERE held_us > 0
GROUP BY ALL
