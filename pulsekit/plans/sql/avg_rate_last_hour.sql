SELECT CAST((20 * sum(heart_rate) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_rate
FROM stored_readings
WHERE epoch_us(timestamp) >= (SELECT epoch_us(max(timestamp)) FROM stored_readings) - 3600000000
