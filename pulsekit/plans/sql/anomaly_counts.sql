SELECT customer_id, coalesce(anomaly_type, 'UNKNOWN') AS anomaly_type, count(*) AS count
FROM stored_readings WHERE is_anomaly
GROUP BY 1, 2
