SELECT count(DISTINCT customer_id) AS customers
FROM stored_readings
WHERE epoch_us(timestamp) >= (SELECT epoch_us(max(timestamp)) FROM stored_readings) - 3600000000
