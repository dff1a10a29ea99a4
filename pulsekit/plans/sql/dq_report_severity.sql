WITH b AS (
  SELECT DISTINCT *, CAST(make_timestamptz(epoch_us(recorded_at) + 3599999999) AS DATE) AS day FROM dq_snapshots
), agg AS (SELECT day, avg(overall_score) AS avg_score FROM b GROUP BY day),
rules AS (
  SELECT day, kv.key AS name, sum(kv.value) AS n
  FROM (SELECT day, unnest(map_entries(CAST(rule_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv FROM b)
  GROUP BY ALL
), custs AS (
  SELECT day, kv.key AS name, sum(kv.value) AS n
  FROM (SELECT day, unnest(map_entries(CAST(customer_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv
        FROM b WHERE customer_failures IS NOT NULL)
  GROUP BY ALL
), tr AS (
  SELECT day, string_agg(name || ' (' || n || ')', ', ' ORDER BY n DESC, name) AS txt FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, name) AS rk FROM rules) WHERE rk <= 5 GROUP BY day
), tc AS (
  SELECT day, string_agg(name || ' (' || n || ')', ', ' ORDER BY n DESC, name) AS txt FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, name) AS rk FROM custs) WHERE rk <= 5 GROUP BY day
)
SELECT agg.day,
       CASE WHEN avg_score < 80 THEN 'critical' WHEN avg_score < 90 THEN 'warning' ELSE 'info' END AS severity,
       avg_score < 80 AS degradation_notice,
       coalesce(tr.txt, '') AS top_rules_text, coalesce(tc.txt, '') AS top_customers_text
FROM agg LEFT JOIN tr USING (day) LEFT JOIN tc USING (day)
