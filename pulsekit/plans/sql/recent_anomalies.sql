SELECT a.id, a.customer_id, c.customer_name, a.heart_rate, a.anomaly_type, a.timestamp
FROM anomaly_log a JOIN customer_profiles c USING (customer_id)
ORDER BY a.timestamp DESC, a.id DESC
LIMIT 50
