-- State changes per host service; flapping when changes >= (checks - 1) / 2 and >= 3.
WITH c AS (SELECT DISTINCT * FROM service_checks WHERE observed IS NOT NULL),
p AS (
    SELECT host, service, observed,
           lag(observed) OVER (PARTITION BY host, service ORDER BY checked_at, check_id) AS prev
    FROM c
), g AS (
    SELECT host, service, count(*) AS checks, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> observed) AS changes
    FROM p GROUP BY host, service
)
SELECT host, service, checks, changes, changes >= (checks - 1) / 2 AND changes >= 3 AS flapping
FROM g WHERE checks >= 2
