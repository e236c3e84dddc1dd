-- The monitored turbines' evaluation rows, taking turns.
SELECT row_number() OVER (ORDER BY turn, turbine_id) - 1 AS position, *
FROM (
    SELECT row_number() OVER (PARTITION BY turbine_id ORDER BY row_id) - 1 AS turn, *
    FROM unlabelled_readings
    WHERE turbine_id IN (SELECT turbine_id FROM monitored_turbines)
)
