WITH b AS (
  SELECT CASE WHEN heart_rate < 50 THEN 'under 50' WHEN heart_rate <= 59 THEN '50-59'
              WHEN heart_rate <= 100 THEN '60-100' WHEN heart_rate <= 150 THEN '101-150' ELSE 'over 150' END AS band,
         CASE WHEN heart_rate < 50 THEN 1 WHEN heart_rate <= 59 THEN 2
              WHEN heart_rate <= 100 THEN 3 WHEN heart_rate <= 150 THEN 4 ELSE 5 END AS ord
  FROM stored_readings
), c AS (SELECT band, ord, count(*) AS readings FROM b GROUP BY 1, 2)
SELECT band, ord, readings,
       CAST((2 * 100 * 100 * readings + (SELECT count(*) FROM stored_readings))
            // (2 * (SELECT count(*) FROM stored_readings)) AS DOUBLE) / 100 AS percentage
FROM c ORDER BY ord
