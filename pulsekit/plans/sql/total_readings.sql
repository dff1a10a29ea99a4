SELECT count(*) AS rows FROM stored_readings
