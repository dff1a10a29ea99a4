WITH r AS (
  SELECT DISTINCT customer_id, timestamp, heart_rate FROM stored_readings WHERE heart_rate BETWEEN 20 AND 300),
l AS (
  SELECT customer_id, timestamp, avg(heart_rate) OVER w AS level, count(*) OVER w AS n
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp
    RANGE BETWEEN INTERVAL '299.999999 seconds' PRECEDING AND CURRENT ROW))
SELECT customer_id, CAST(timestamp AS DATE) AS day, min(level) AS resting_rate, min_by(timestamp, (level, timestamp)) AS measured_at
FROM l WHERE n >= 30 GROUP BY ALL
