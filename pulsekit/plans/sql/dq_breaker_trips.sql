WITH b AS (SELECT DISTINCT * FROM dq_snapshots), p AS (SELECT epoch_us(max(recorded_at)) AS a FROM b)
SELECT count(*) FILTER (WHERE circuit_breaker_tripped AND epoch_us(recorded_at) > (SELECT a FROM p) - 3600000000
                        AND epoch_us(recorded_at) <= (SELECT a FROM p)) AS trips
FROM b
