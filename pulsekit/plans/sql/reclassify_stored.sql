WITH r AS (
  SELECT id, is_anomaly, anomaly_type,
         CASE WHEN heart_rate < 50 THEN 'LOW' WHEN heart_rate > 150 THEN 'HIGH' END AS new_type
  FROM stored_readings
)
SELECT 'reflag' AS action, id AS reading_id, new_type AS anomaly_type FROM r
WHERE is_anomaly IS NULL OR is_anomaly <> (new_type IS NOT NULL) OR anomaly_type IS DISTINCT FROM new_type
UNION ALL
SELECT 'add_log', id, new_type FROM r
WHERE new_type IS NOT NULL AND id NOT IN (SELECT reading_id FROM anomaly_log WHERE reading_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'stale_log', a.reading_id, r.new_type
FROM anomaly_log a LEFT JOIN r ON r.id = a.reading_id
WHERE a.reading_id IS NOT NULL AND (r.new_type IS NULL OR r.new_type <> a.anomaly_type)
