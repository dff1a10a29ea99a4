WITH r AS (
  SELECT epoch_us(ingested_at) - epoch_us(timestamp) AS d
  FROM stored_readings
  WHERE epoch_us(ingested_at) >= (SELECT epoch_us(max(ingested_at)) FROM stored_readings) - 3600000000
    AND ingested_at <= (SELECT max(ingested_at) FROM stored_readings)
), a AS (SELECT sum(d) AS s, max(d) AS mx, min(d) AS mn, count(*) AS n FROM r)
SELECT CAST(sign(s) * ((2 * abs(s) * 1000 + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 1000 AS avg_delay,
       CAST(sign(mx) * ((2 * abs(mx) * 1000 + 1000000) // 2000000) AS DOUBLE) / 1000 AS max_delay,
       CAST(sign(mn) * ((2 * abs(mn) * 1000 + 1000000) // 2000000) AS DOUBLE) / 1000 AS min_delay,
       n AS rows
FROM a
