WITH rules(alert_name, metric, limit_value, hold_s, severity) AS (
  VALUES ('DQOverallScoreLow', 'dq_overall_score', 90.0, 300, 'warning'),
         ('DQOverallScoreCritical', 'dq_overall_score', 80.0, 180, 'critical'),
         ('DQCompletenessLow', 'dq_completeness_score', 95.0, 300, 'warning'),
         ('DQValidityLow', 'dq_validity_score', 90.0, 300, 'warning')
), s AS (
  SELECT DISTINCT scraped_at, instance, metric, labels, value FROM metric_samples
), r AS (
  SELECT rules.*, s.scraped_at, s.instance, coalesce(NOT isnan(s.value) AND s.value < rules.limit_value, false) AS is_on
  FROM s JOIN rules USING (metric)
), o AS (
  SELECT *, lag(is_on) OVER w AS prev_on, lead(scraped_at) OVER w AS next_t
  FROM r WINDOW w AS (PARTITION BY alert_name, instance ORDER BY scraped_at)
), e AS (
  SELECT *, sum(CASE WHEN is_on AND NOT coalesce(prev_on, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY alert_name, instance ORDER BY scraped_at) AS ep
  FROM o
), g AS (
  SELECT alert_name, instance, hold_s, severity, ep, min(scraped_at) AS s, max(scraped_at) AS l,
         arg_max(next_t, scraped_at) AS en
  FROM e WHERE is_on GROUP BY ALL
)
SELECT alert_name, instance, s AS started_at, s + to_seconds(hold_s) AS fired_at, en AS resolved_at, severity
FROM g WHERE epoch_us(coalesce(en, l)) - epoch_us(s) >= hold_s * 1000000
