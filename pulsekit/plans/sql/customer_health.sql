WITH p AS (SELECT max(timestamp) AS as_of FROM stored_readings),
seen AS (SELECT * FROM stored_readings WHERE timestamp <= (SELECT as_of FROM p)),
s AS (
  SELECT customer_id, count(*) AS readings, count(*) FILTER (WHERE heart_rate < 50) AS low,
         count(*) FILTER (WHERE heart_rate > 150) AS high, max(timestamp) AS last_seen
  FROM seen GROUP BY 1
),
l AS (SELECT customer_id, count(*) AS logged FROM anomaly_log WHERE timestamp <= (SELECT as_of FROM p) GROUP BY 1),
u AS (
  SELECT customer_id, count(*) AS unlogged FROM seen
  WHERE (heart_rate < 50 OR heart_rate > 150)
    AND id NOT IN (SELECT reading_id FROM anomaly_log WHERE reading_id IS NOT NULL)
  GROUP BY 1
)
SELECT c.customer_id, coalesce(s.readings, 0) AS readings, coalesce(s.low, 0) AS low, coalesce(s.high, 0) AS high,
       coalesce(l.logged, 0) AS logged, coalesce(u.unlogged, 0) AS unlogged, s.last_seen,
       CASE WHEN s.last_seen IS NULL THEN 'NEVER'
            WHEN epoch_us((SELECT as_of FROM p)) - epoch_us(s.last_seen) >= 120000000 THEN 'FAILED'
            ELSE 'ACTIVE' END AS status
FROM customer_profiles c
LEFT JOIN s USING (customer_id) LEFT JOIN l USING (customer_id) LEFT JOIN u USING (customer_id)
