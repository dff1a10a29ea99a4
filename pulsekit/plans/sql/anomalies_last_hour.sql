SELECT a.id, a.customer_id, c.customer_name, a.heart_rate, a.anomaly_type, a.timestamp
FROM anomaly_log a JOIN customer_profiles c USING (customer_id)
WHERE epoch_us(a.timestamp) >= (SELECT epoch_us(max(timestamp)) FROM anomaly_log) - 3600000000
  AND a.timestamp <= (SELECT max(timestamp) FROM anomaly_log)
