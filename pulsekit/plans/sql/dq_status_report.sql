WITH b AS (SELECT DISTINCT * FROM dq_snapshots),
p AS (SELECT max(recorded_at) AS as_of FROM b),
u AS (SELECT * FROM b WHERE recorded_at <= (SELECT as_of FROM p)),
rules AS (
  SELECT kv.key AS name, sum(kv.value) AS n
  FROM (SELECT unnest(map_entries(CAST(rule_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv FROM u) GROUP BY ALL
), custs AS (
  SELECT kv.key AS name, sum(kv.value) AS n
  FROM (SELECT unnest(map_entries(CAST(customer_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv
        FROM u WHERE customer_failures IS NOT NULL) GROUP BY ALL
), m AS (
  SELECT sum(CAST(CAST(overall_score AS DECIMAL(20,10)) * 10000000000 AS HUGEINT))
           FILTER (WHERE epoch_us(recorded_at) > epoch_us((SELECT as_of FROM p)) - 1800000000
                     AND recorded_at <= (SELECT as_of FROM p)) AS cs,
         count(*) FILTER (WHERE epoch_us(recorded_at) > epoch_us((SELECT as_of FROM p)) - 1800000000
                     AND recorded_at <= (SELECT as_of FROM p)) AS cn,
         sum(CAST(CAST(overall_score AS DECIMAL(20,10)) * 10000000000 AS HUGEINT))
           FILTER (WHERE epoch_us(recorded_at) > epoch_us((SELECT as_of FROM p)) - 3600000000
                     AND epoch_us(recorded_at) <= epoch_us((SELECT as_of FROM p)) - 1800000000) AS ps,
         count(*) FILTER (WHERE epoch_us(recorded_at) > epoch_us((SELECT as_of FROM p)) - 3600000000
                     AND epoch_us(recorded_at) <= epoch_us((SELECT as_of FROM p)) - 1800000000) AS pn
  FROM b
), c AS (
  SELECT *, CASE WHEN cn > 0 THEN cs ELSE 1000000000000 END AS c_sum, CASE WHEN cn > 0 THEN cn ELSE 1 END AS c_n FROM m
), d AS (
  SELECT *, CASE WHEN pn > 0 THEN ps ELSE c_sum END AS p_sum, CASE WHEN pn > 0 THEN pn ELSE c_n END AS p_n FROM c
), t AS (SELECT *, c_sum * p_n - p_sum * c_n AS num, c_n * p_n * 10000000000 AS den FROM d)
SELECT count(*) AS batches, coalesce(sum(batch_size), 0)::BIGINT AS rows, coalesce(sum(passed), 0)::BIGINT AS passed,
       coalesce(sum(failed), 0)::BIGINT AS failed,
       CASE WHEN coalesce(sum(batch_size), 0) = 0 THEN 100.0 ELSE sum(passed) * 100.0 / sum(batch_size) END AS pass_rate,
       coalesce((SELECT list(name ORDER BY n DESC, name) FROM (SELECT * FROM rules ORDER BY n DESC, name LIMIT 5)), [])
         AS top_rules,
       coalesce((SELECT list(name ORDER BY n DESC, name) FROM (SELECT * FROM custs ORDER BY n DESC, name LIMIT 5)), [])
         AS top_customers,
       (SELECT CASE WHEN num > den THEN 'improving' WHEN num < -den THEN 'degrading' ELSE 'stable' END FROM t)
         AS trend,
       (SELECT (CAST(sign(c_sum) * (((abs(c_sum) * 100) // (c_n * 10000000000)) + (CASE WHEN 2 * ((abs(c_sum) * 100) - ((abs(c_sum) * 100) // (c_n * 10000000000)) * (c_n * 10000000000)) > (c_n * 10000000000) OR (2 * ((abs(c_sum) * 100) - ((abs(c_sum) * 100) // (c_n * 10000000000)) * (c_n * 10000000000)) = (c_n * 10000000000) AND ((abs(c_sum) * 100) // (c_n * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END)) AS DOUBLE) / 100) FROM t) AS current_score,
       (SELECT (CAST(sign(num) * (((abs(num) * 100) // (den)) + (CASE WHEN 2 * ((abs(num) * 100) - ((abs(num) * 100) // (den)) * (den)) > (den) OR (2 * ((abs(num) * 100) - ((abs(num) * 100) // (den)) * (den)) = (den) AND ((abs(num) * 100) // (den)) % 2 = 1) THEN 1 ELSE 0 END)) AS DOUBLE) / 100) FROM t) AS delta
FROM u
