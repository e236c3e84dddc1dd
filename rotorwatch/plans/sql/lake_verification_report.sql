SELECT
    count(*) AS total_rows,
    count(DISTINCT turbine_id) AS turbines,
    min(event_time) AS first_event,
    max(event_time) AS last_event,
    count(*) AS file_rows,
    round(avg(power_output_kw)::DECIMAL(38, 6), 2)::DOUBLE AS file_avg_power_kw
FROM lake_readings
