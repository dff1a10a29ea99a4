SELECT id, row_number() OVER (ORDER BY timestamp, id) AS seq, timestamp, heart_rate, customer_id
FROM stored_readings
WHERE epoch_us(timestamp) >= (SELECT epoch_us(max(timestamp)) FROM stored_readings) - 3600000000
