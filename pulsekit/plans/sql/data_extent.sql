SELECT count(*) AS rows, min(timestamp) AS earliest, max(timestamp) AS latest,
       CAST(epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS DOUBLE) / 1000000 AS span_seconds
FROM stored_readings
