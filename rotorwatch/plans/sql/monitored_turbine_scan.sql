SELECT * FROM lake_readings WHERE turbine_id IN (SELECT turbine_id FROM monitored_turbines)
