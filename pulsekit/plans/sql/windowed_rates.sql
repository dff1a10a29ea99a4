WITH s AS (
  SELECT DISTINCT scraped_at, instance, metric, labels, value FROM metric_samples WHERE metric LIKE '%\_total' ESCAPE '\'
), p AS (
  SELECT instance, metric, list_sort(list_filter(string_split(labels, ','), lambda x: x <> '')) AS lset, scraped_at,
         epoch_us(scraped_at) AS t, lag(epoch_us(scraped_at)) OVER w AS pt, value, lag(value) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY instance, metric, list_sort(list_filter(string_split(labels, ','), lambda x: x <> ''))
                      ORDER BY scraped_at)
), i AS (
  SELECT *, CASE WHEN pv IS NULL THEN NULL WHEN value < pv THEN value ELSE value - pv END AS inc FROM p
)
SELECT a.instance, a.metric, a.lset AS labels, a.scraped_at,
       coalesce(sum(b.inc), 0.0) AS increase, coalesce(sum(b.inc), 0.0) / 300 AS rate
FROM i a LEFT JOIN i b
  ON a.instance = b.instance AND a.metric = b.metric AND a.lset = b.lset
 AND b.t > a.t - 300000000 AND b.t <= a.t AND b.pt > a.t - 300000000
GROUP BY a.instance, a.metric, a.lset, a.scraped_at
