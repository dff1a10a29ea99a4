WITH b AS (SELECT DISTINCT * FROM dq_snapshots)
SELECT count(*) AS batches, coalesce(sum(batch_size), 0)::BIGINT AS rows,
       coalesce(sum(passed), 0)::BIGINT AS passed, coalesce(sum(failed), 0)::BIGINT AS failed,
       CASE WHEN coalesce(sum(batch_size), 0) = 0 THEN 100.0 ELSE sum(passed) * 100.0 / sum(batch_size) END AS pass_rate,
       coalesce(avg(completeness_score), 100.0) AS avg_completeness,
       coalesce(avg(validity_score), 100.0) AS avg_validity,
       coalesce(avg(consistency_score), 100.0) AS avg_consistency,
       coalesce(avg(timeliness_score), 100.0) AS avg_timeliness,
       coalesce(avg(uniqueness_score), 100.0) AS avg_uniqueness,
       coalesce(avg(statistical_score), 100.0) AS avg_statistical
FROM b
