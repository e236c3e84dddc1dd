SELECT event_time::DATE AS event_date, *, count(*) AS copies FROM lake_readings GROUP BY ALL
