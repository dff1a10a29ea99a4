WITH b AS (SELECT DISTINCT batch_id, rule_failures FROM dq_snapshots),
e AS (SELECT unnest(map_entries(CAST(rule_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv FROM b),
t AS (SELECT kv.key AS rule_name, sum(kv.value)::BIGINT AS total FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, rule_name) AS INTEGER) AS rank, rule_name, total
FROM t QUALIFY rank <= 10
