WITH s AS (
  SELECT DISTINCT scraped_at, instance, metric, labels, value FROM metric_samples
  WHERE metric IN ('processing_latency_seconds_sum', 'processing_latency_seconds_count')
), p AS (
  SELECT instance, metric, epoch_us(scraped_at) AS t,
         lag(epoch_us(scraped_at)) OVER w AS pt, value, lag(value) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY instance, metric, list_sort(list_filter(string_split(labels, ','), lambda x: x <> ''))
                      ORDER BY scraped_at)
), i AS (
  SELECT instance, metric, t // 300000000 AS win, CASE WHEN value < pv THEN value ELSE value - pv END AS inc
  FROM p WHERE pt IS NOT NULL AND pt // 300000000 = t // 300000000
), w AS (
  SELECT instance, win, sum(inc) FILTER (WHERE metric = 'processing_latency_seconds_sum') AS total,
         sum(inc) FILTER (WHERE metric = 'processing_latency_seconds_count') AS batches
  FROM i GROUP BY ALL
)
SELECT instance, make_timestamptz(win * 300000000) AS window_start, batches, total / batches AS mean_seconds
FROM w WHERE batches > 0
