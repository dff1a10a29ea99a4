WITH w AS (
  SELECT id, customer_id, timestamp, heart_rate,
         sum(heart_rate) OVER f AS s, count(*) OVER f AS n
  FROM stored_readings
  WHERE customer_id = 'CUST-001'
  WINDOW f AS (ORDER BY timestamp, id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT id, customer_id, timestamp, heart_rate, CAST((20 * s + n) // (2 * n) AS DOUBLE) / 10 AS rolling_avg
FROM w ORDER BY timestamp DESC, id DESC LIMIT 50
