WITH s AS (
  SELECT DISTINCT scraped_at, instance, metric, labels, value FROM metric_samples
  WHERE metric IN ('kafka_producer_connected', 'kafka_consumer_connected', 'database_connected')
), r AS (
  SELECT *, CASE metric WHEN 'kafka_producer_connected' THEN 'KafkaProducerDown'
                        WHEN 'kafka_consumer_connected' THEN 'KafkaConsumerDown' ELSE 'DatabaseDown' END AS alert_name,
         coalesce(NOT isnan(value) AND value = 0, false) AS is_on,
         list_sort(list_filter(string_split(labels, ','), lambda x: x <> '')) AS lset
  FROM s
), o AS (
  SELECT *, lag(is_on) OVER w AS prev_on, lead(scraped_at) OVER w AS next_t
  FROM r WINDOW w AS (PARTITION BY alert_name, instance, metric, lset ORDER BY scraped_at)
), e AS (
  SELECT *, sum(CASE WHEN is_on AND NOT coalesce(prev_on, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY alert_name, instance, metric, lset ORDER BY scraped_at) AS ep
  FROM o
), g AS (
  SELECT alert_name, instance, metric, lset, ep, min(scraped_at) AS s, max(scraped_at) AS l, arg_max(next_t, scraped_at) AS en
  FROM e WHERE is_on GROUP BY ALL
)
SELECT alert_name, instance, s AS started_at, s + INTERVAL 60 SECOND AS fired_at, en AS resolved_at, 'critical' AS severity
FROM g WHERE epoch_us(coalesce(en, l)) - epoch_us(s) >= 60000000
