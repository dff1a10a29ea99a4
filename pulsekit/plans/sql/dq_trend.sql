WITH b AS (SELECT DISTINCT * FROM dq_snapshots), p AS (SELECT epoch_us(max(recorded_at)) AS a FROM b),
s AS (
  SELECT sum(CAST(CAST(overall_score AS DECIMAL(20,10)) * 10000000000 AS HUGEINT))
           FILTER (WHERE epoch_us(recorded_at) > (SELECT a FROM p) - 1800000000 AND epoch_us(recorded_at) <= (SELECT a FROM p)) AS cs,
         count(*) FILTER (WHERE epoch_us(recorded_at) > (SELECT a FROM p) - 1800000000 AND epoch_us(recorded_at) <= (SELECT a FROM p)) AS cn,
         sum(CAST(CAST(overall_score AS DECIMAL(20,10)) * 10000000000 AS HUGEINT))
           FILTER (WHERE epoch_us(recorded_at) > (SELECT a FROM p) - 3600000000 AND epoch_us(recorded_at) <= (SELECT a FROM p) - 1800000000) AS ps,
         count(*) FILTER (WHERE epoch_us(recorded_at) > (SELECT a FROM p) - 3600000000 AND epoch_us(recorded_at) <= (SELECT a FROM p) - 1800000000) AS pn
  FROM b
), c AS (
  SELECT *, CASE WHEN cn > 0 THEN cs ELSE 1000000000000 END AS c_sum, CASE WHEN cn > 0 THEN cn ELSE 1 END AS c_n FROM s
), d AS (
  SELECT *, CASE WHEN pn > 0 THEN ps ELSE c_sum END AS p_sum, CASE WHEN pn > 0 THEN pn ELSE c_n END AS p_n FROM c
), e AS (SELECT *, c_sum * p_n - p_sum * c_n AS num, c_n * p_n * 10000000000 AS den FROM d)
SELECT (CAST(sign(c_sum) * (((abs(c_sum) * 100) // (c_n * 10000000000)) + (CASE WHEN 2 * ((abs(c_sum) * 100) - ((abs(c_sum) * 100) // (c_n * 10000000000)) * (c_n * 10000000000)) > (c_n * 10000000000) OR (2 * ((abs(c_sum) * 100) - ((abs(c_sum) * 100) // (c_n * 10000000000)) * (c_n * 10000000000)) = (c_n * 10000000000) AND ((abs(c_sum) * 100) // (c_n * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END)) AS DOUBLE) / 100) AS current_score,
       (CAST(sign(p_sum) * (((abs(p_sum) * 100) // (p_n * 10000000000)) + (CASE WHEN 2 * ((abs(p_sum) * 100) - ((abs(p_sum) * 100) // (p_n * 10000000000)) * (p_n * 10000000000)) > (p_n * 10000000000) OR (2 * ((abs(p_sum) * 100) - ((abs(p_sum) * 100) // (p_n * 10000000000)) * (p_n * 10000000000)) = (p_n * 10000000000) AND ((abs(p_sum) * 100) // (p_n * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END)) AS DOUBLE) / 100) AS previous_score,
       (CAST(sign(num) * (((abs(num) * 100) // (den)) + (CASE WHEN 2 * ((abs(num) * 100) - ((abs(num) * 100) // (den)) * (den)) > (den) OR (2 * ((abs(num) * 100) - ((abs(num) * 100) // (den)) * (den)) = (den) AND ((abs(num) * 100) // (den)) % 2 = 1) THEN 1 ELSE 0 END)) AS DOUBLE) / 100) AS delta,
       CASE WHEN num > den THEN 'improving' WHEN num < -den THEN 'degrading' ELSE 'stable' END AS trend
FROM e
