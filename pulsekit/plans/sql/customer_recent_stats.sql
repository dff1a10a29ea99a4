SELECT 'CUST-007' AS customer_id, count(*) AS readings, min(heart_rate) AS min_rate, max(heart_rate) AS max_rate,
       avg(heart_rate) AS avg_rate
FROM (SELECT heart_rate FROM stored_readings WHERE customer_id = 'CUST-007' ORDER BY timestamp DESC, id DESC LIMIT 200)
