WITH b AS (SELECT DISTINCT batch_id, customer_failures FROM dq_snapshots WHERE customer_failures IS NOT NULL),
e AS (SELECT unnest(map_entries(CAST(customer_failures::JSON AS MAP(VARCHAR, BIGINT)))) AS kv FROM b),
t AS (SELECT kv.key AS customer_id, sum(kv.value)::BIGINT AS total FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total
FROM t QUALIFY rank <= 10
