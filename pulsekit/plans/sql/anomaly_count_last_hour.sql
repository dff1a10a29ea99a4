SELECT count(*) AS anomalies
FROM anomaly_log
WHERE epoch_us(timestamp) >= (SELECT epoch_us(max(timestamp)) FROM anomaly_log) - 3600000000
