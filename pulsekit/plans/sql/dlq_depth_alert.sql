WITH e AS (SELECT DISTINCT ON (partition, "offset") * FROM dead_letters),
o AS (SELECT arrived_at, row_number() OVER (ORDER BY arrived_at, partition, "offset") AS n FROM e)
SELECT arrived_at AS alert_at, n AS depth FROM o WHERE n = 101
