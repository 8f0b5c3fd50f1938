-- Action per host service from its latest check.
WITH c AS (SELECT DISTINCT * FROM service_checks),
l AS (
    SELECT host, service, lower(trim(desired)) AS desired, observed, checked_at FROM c
    QUALIFY row_number() OVER (PARTITION BY host, service ORDER BY checked_at DESC, check_id DESC) = 1
)
SELECT host, service, desired, observed,
       CASE WHEN desired IS NULL OR desired NOT IN ('running', 'stopped') THEN 'invalid'
            WHEN observed IS NULL THEN 'unknown'
            WHEN desired = 'running' AND observed = 'stopped' THEN 'start'
            WHEN desired = 'running' AND observed = 'not-found' THEN 'install'
            WHEN desired = 'stopped' AND observed = 'running' THEN 'stop'
            ELSE 'none' END AS action,
       checked_at
FROM l
