WITH b AS (
  SELECT DISTINCT *, CAST(make_timestamptz(epoch_us(recorded_at) + 3599999999) AS DATE) AS day FROM dq_snapshots
), e AS (
  SELECT day, CAST(day AS TIMESTAMPTZ) + INTERVAL 23 HOUR AS period_end, * EXCLUDE (day) FROM b
), agg AS (
  SELECT day, count(*) AS batches, sum(batch_size)::BIGINT AS rows, sum(passed)::BIGINT AS passed,
         sum(failed)::BIGINT AS failed, avg(overall_score) AS avg_score,
         sum(CAST(CAST(overall_score AS DECIMAL(20,10)) * 10000000000 AS HUGEINT))
           FILTER (WHERE epoch_us(recorded_at) > epoch_us(period_end) - 43200000000) AS cs,
         count(*) FILTER (WHERE epoch_us(recorded_at) > epoch_us(period_end) - 43200000000) AS cn,
         sum(CAST(CAST(overall_score AS DECIMAL(20,10)) * 10000000000 AS HUGEINT))
           FILTER (WHERE epoch_us(recorded_at) <= epoch_us(period_end) - 43200000000) AS ps,
         count(*) FILTER (WHERE epoch_us(recorded_at) <= epoch_us(period_end) - 43200000000) AS pn
  FROM e GROUP BY day
), rules AS (
  SELECT day, kv.key AS name, sum(kv.value) AS n
  FROM (SELECT day, unnest(map_entries(CAST(rule_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv FROM b)
  GROUP BY ALL
), custs AS (
  SELECT day, kv.key AS name, sum(kv.value) AS n
  FROM (SELECT day, unnest(map_entries(CAST(customer_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv
        FROM b WHERE customer_failures IS NOT NULL)
  GROUP BY ALL
), tr AS (
  SELECT day, list(name ORDER BY n DESC, name) AS top FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, name) AS rk FROM rules) WHERE rk <= 5 GROUP BY day
), tc AS (
  SELECT day, list(name ORDER BY n DESC, name) AS top FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, name) AS rk FROM custs) WHERE rk <= 5 GROUP BY day
), c AS (
  SELECT *, CASE WHEN cn > 0 THEN cs ELSE 1000000000000 END AS c_sum, CASE WHEN cn > 0 THEN cn ELSE 1 END AS c_n FROM agg
), d AS (
  SELECT *, CASE WHEN pn > 0 THEN ps ELSE c_sum END AS p_sum, CASE WHEN pn > 0 THEN pn ELSE c_n END AS p_n FROM c
), v AS (SELECT *, c_sum * p_n - p_sum * c_n AS num, c_n * p_n * 10000000000 AS den FROM d)
SELECT v.day, batches, rows, passed, failed, avg_score,
       coalesce(tr.top, []) AS top_rules, coalesce(tc.top, []) AS top_customers,
       CASE WHEN num > den THEN 'improving' WHEN num < -den THEN 'degrading' ELSE 'stable' END AS trend,
       (CAST(sign(num) * (((abs(num) * 100) // (den)) + (CASE WHEN 2 * ((abs(num) * 100) - ((abs(num) * 100) // (den)) * (den)) > (den) OR (2 * ((abs(num) * 100) - ((abs(num) * 100) // (den)) * (den)) = (den) AND ((abs(num) * 100) // (den)) % 2 = 1) THEN 1 ELSE 0 END)) AS DOUBLE) / 100) AS delta
FROM v LEFT JOIN tr USING (day) LEFT JOIN tc USING (day)
