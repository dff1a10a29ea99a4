WITH s AS (
  SELECT customer_id, count(*) AS n, sum(heart_rate) AS total, min(heart_rate) AS mn, max(heart_rate) AS mx,
         stddev_samp(heart_rate) AS sd, count(*) FILTER (WHERE is_anomaly) AS an,
         min(timestamp) AS f, max(timestamp) AS l
  FROM stored_readings GROUP BY 1
)
SELECT c.customer_id, c.customer_name,
       coalesce(s.n, 0) AS readings,
       CAST((20 * s.total + s.n) // (2 * s.n) AS DOUBLE) / 10 AS avg_rate,
       s.mn AS min_rate, s.mx AS max_rate,
       round(s.sd, 2) AS stddev_rate,
       coalesce(s.an, 0) AS anomalies,
       s.f AS first_seen, s.l AS last_seen
FROM customer_profiles c LEFT JOIN s USING (customer_id)
