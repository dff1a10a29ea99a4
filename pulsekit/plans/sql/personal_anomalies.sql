WITH r AS (SELECT *, CAST(timestamp AS DATE) AS day FROM stored_readings),
days AS (SELECT DISTINCT customer_id, day FROM r),
base AS (
  SELECT d.customer_id, d.day, avg(b.heart_rate) AS mean, stddev_samp(b.heart_rate) AS sd
  FROM days d JOIN r b ON b.customer_id = d.customer_id AND b.day >= d.day - 7 AND b.day < d.day
  GROUP BY ALL HAVING count(*) >= 2)
SELECT id, customer_id, heart_rate, timestamp, mean AS baseline_mean, sd AS baseline_sd,
  CASE WHEN heart_rate > mean THEN 'up' ELSE 'down' END AS direction,
  CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END AS fixed_type
FROM r JOIN base USING (customer_id, day)
WHERE abs(heart_rate - mean) > 3 * sd
