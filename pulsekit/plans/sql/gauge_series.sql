WITH g AS (
  SELECT DISTINCT instance, metric, list_sort(list_filter(string_split(labels, ','), lambda x: x <> '')) AS lset,
         epoch_us(scraped_at) AS t, value
  FROM metric_samples
  WHERE metric IN ('kafka_producer_connected', 'kafka_consumer_connected', 'database_connected', 'consumer_lag',
                   'dq_overall_score', 'dq_completeness_score', 'dq_validity_score')
), b AS (SELECT instance, metric, lset, min(t) AS first_t, max(t) AS last_t FROM g GROUP BY ALL),
s AS (
  SELECT instance, metric, lset, t, value,
         unnest(range(CAST(ceil(t / 60000000.0) AS BIGINT) * 60000000,
                      ((t + 299999999) // 60000000) * 60000000 + 1, 60000000)) AS step_us
  FROM g
), l AS (SELECT instance, metric, lset, step_us, arg_max(value, t) AS value FROM s GROUP BY ALL)
SELECT l.instance, l.metric, l.lset AS labels, make_timestamptz(l.step_us) AS step_at, l.value
FROM l JOIN b USING (instance, metric, lset)
WHERE l.step_us >= b.first_t AND l.step_us <= b.last_t
