WITH r AS (
  SELECT DISTINCT customer_id, timestamp, heart_rate,
    CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END AS kind
  FROM stored_readings),
n AS (
  SELECT *, lag(kind) OVER w AS before, lag(timestamp) OVER w AS last_at
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY timestamp, heart_rate)),
g AS (
  SELECT *, count(*) FILTER (before IS DISTINCT FROM kind OR timestamp >= last_at + INTERVAL 120 SECOND)
    OVER (PARTITION BY customer_id ORDER BY timestamp, heart_rate) AS run
  FROM n)
SELECT customer_id, kind AS anomaly_type, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings,
  CASE WHEN kind = 'LOW' THEN min(heart_rate) ELSE max(heart_rate) END AS extreme_rate
FROM g WHERE kind IS NOT NULL GROUP BY customer_id, kind, run
