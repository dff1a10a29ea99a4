WITH logged AS (SELECT reading_id, min(id) AS log_id FROM anomaly_log WHERE reading_id IS NOT NULL GROUP BY 1),
sets AS (
  SELECT min(r.id) AS id, count(*) AS copies, min(l.log_id) AS log_id
  FROM stored_readings r LEFT JOIN logged l ON l.reading_id = r.id
  GROUP BY r.customer_id, r.timestamp, r.heart_rate)
SELECT id, r.customer_id, r.heart_rate, r.timestamp, r.is_anomaly, r.anomaly_type, r.ingested_at, copies, log_id
FROM sets JOIN stored_readings r USING (id)
