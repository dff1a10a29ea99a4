SELECT (SELECT count(*) FROM stored_readings) AS total_readings,
       (SELECT coalesce(avg(heart_rate), 0) FROM (
          SELECT heart_rate FROM stored_readings ORDER BY timestamp DESC, id DESC LIMIT 100)) AS recent_avg,
       (SELECT least(count(*), 100) FROM anomaly_log) AS anomalies,
       (SELECT count(*) FROM customer_profiles) AS customers
