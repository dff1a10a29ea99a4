SELECT customer_id,
       to_timestamp((epoch_us(timestamp) // 3600000000) * 3600) AS hour,
       CAST((20 * sum(heart_rate) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_rate,
       min(heart_rate) AS min_rate,
       max(heart_rate) AS max_rate,
       count(*) AS readings,
       count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM stored_readings
GROUP BY 1, 2
