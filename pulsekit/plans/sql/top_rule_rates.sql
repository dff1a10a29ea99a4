WITH s AS (
  SELECT DISTINCT scraped_at, instance, metric, labels, value FROM metric_samples
  WHERE metric = 'dq_rule_failures_total'
), p AS (
  SELECT *, list_sort(list_filter(string_split(labels, ','), lambda x: x <> '')) AS lset, epoch_us(scraped_at) AS t,
         lag(epoch_us(scraped_at)) OVER w AS pt, lag(value) OVER w AS pv
  FROM s WINDOW w AS (PARTITION BY instance, metric, list_sort(list_filter(string_split(labels, ','), lambda x: x <> ''))
                      ORDER BY scraped_at)
), i AS (
  SELECT t // 300000000 AS win,
         (list_filter(lset, lambda x: starts_with(x, 'rule_name=')))[1][11:] AS rule_name,
         CASE WHEN value < pv THEN value ELSE value - pv END AS inc
  FROM p WHERE pt IS NOT NULL AND pt // 300000000 = t // 300000000
), g AS (SELECT win, rule_name, sum(inc) AS increase FROM i GROUP BY ALL HAVING sum(inc) > 0)
SELECT make_timestamptz(win * 300000000) AS window_start,
       CAST(row_number() OVER (PARTITION BY win ORDER BY increase DESC, rule_name) AS INTEGER) AS rank,
       rule_name, increase, increase / 300 AS rate
FROM g QUALIFY rank <= 10
