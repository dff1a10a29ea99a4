SELECT id AS reading_id, customer_id, heart_rate,
       CASE WHEN heart_rate < 50 THEN 'LOW' ELSE 'HIGH' END AS anomaly_type, timestamp
FROM stored_readings WHERE heart_rate < 50 OR heart_rate > 150
