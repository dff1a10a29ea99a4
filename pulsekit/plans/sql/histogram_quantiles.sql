WITH s AS (
  SELECT DISTINCT scraped_at, instance, metric, labels, value FROM metric_samples
  WHERE metric = 'processing_latency_seconds_bucket'
), p AS (
  SELECT instance, list_sort(list_filter(string_split(labels, ','), lambda x: x <> '')) AS lset,
         epoch_us(scraped_at) AS t, lag(epoch_us(scraped_at)) OVER w AS pt, value, lag(value) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY instance, metric, list_sort(list_filter(string_split(labels, ','), lambda x: x <> ''))
                      ORDER BY scraped_at)
), i AS (
  SELECT instance, t // 300000000 AS win,
         CAST((list_filter(lset, lambda x: starts_with(x, 'le=')))[1][4:] AS DOUBLE) AS le,
         CASE WHEN value < pv THEN value ELSE value - pv END AS inc
  FROM p WHERE pt IS NOT NULL AND pt // 300000000 = t // 300000000
), bk AS (SELECT instance, win, le, sum(inc) AS inc FROM i GROUP BY ALL),
o AS (
  SELECT *, lag(le) OVER w AS prev_le, lag(inc) OVER w AS prev_inc,
         max(CASE WHEN NOT isinf(le) THEN le END) OVER (PARTITION BY instance, win) AS fmax,
         max(CASE WHEN isinf(le) THEN inc END) OVER (PARTITION BY instance, win) AS total
  FROM bk WINDOW w AS (PARTITION BY instance, win ORDER BY le)
), q AS (SELECT unnest([0.5, 0.95, 0.99]) AS qq),
hit AS (
  SELECT o.instance, o.win, q.qq, o.total * q.qq AS rnk,
         arg_min(o.le, o.le) FILTER (WHERE o.inc >= o.total * q.qq) AS hle,
         arg_min(o.inc, o.le) FILTER (WHERE o.inc >= o.total * q.qq) AS hinc,
         arg_min(coalesce(o.prev_le, 0.0), o.le) FILTER (WHERE o.inc >= o.total * q.qq) AS lower,
         arg_min(coalesce(o.prev_inc, 0.0), o.le) FILTER (WHERE o.inc >= o.total * q.qq) AS below,
         max(o.fmax) AS fmax
  FROM o, q WHERE o.total > 0 GROUP BY o.instance, o.win, q.qq, o.total
), v AS (
  SELECT instance, win, qq,
         CASE WHEN isinf(hle) THEN fmax ELSE lower + (hle - lower) * (rnk - below) / (hinc - below) END AS val
  FROM hit
)
SELECT instance, make_timestamptz(win * 300000000) AS window_start,
       max(val) FILTER (WHERE qq = 0.5) AS p50, max(val) FILTER (WHERE qq = 0.95) AS p95,
       max(val) FILTER (WHERE qq = 0.99) AS p99
FROM v GROUP BY instance, win
