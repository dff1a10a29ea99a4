SELECT id, heart_rate < 50 OR heart_rate > 150 AS is_anomaly,
       CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END AS anomaly_type,
       is_anomaly IS NULL
         OR is_anomaly <> (heart_rate < 50 OR heart_rate > 150)
         OR anomaly_type IS DISTINCT FROM (CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END)
         AS changed
FROM stored_readings
