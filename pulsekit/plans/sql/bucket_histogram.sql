SELECT b.le, (SELECT count(*) FROM stored_readings WHERE heart_rate <= b.le) AS count
FROM (SELECT unnest([30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 150, 180, 200, 250, 'inf'::DOUBLE]) AS le) b
