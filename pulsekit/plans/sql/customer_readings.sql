SELECT id, customer_id, heart_rate, timestamp, is_anomaly, anomaly_type,
       CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank
FROM stored_readings
WHERE customer_id = 'CUST-007'
QUALIFY rank <= 100
