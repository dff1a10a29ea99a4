SELECT id, customer_id, heart_rate, timestamp, is_anomaly, anomaly_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC, id DESC) AS rn
  FROM stored_readings
) WHERE rn = 1
