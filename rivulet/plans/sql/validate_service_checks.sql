-- Defaults, normalisation and rule checks per service check.
WITH c AS (SELECT DISTINCT * FROM service_checks),
v AS (
    SELECT check_id, lower(trim(coalesce(desired, 'running'))) AS desired, observed,
           host IN (SELECT name FROM nodes) AS known
    FROM c
), r AS (
    SELECT check_id, desired,
           list_filter([CASE WHEN desired NOT IN ('running', 'stopped') THEN 'desired_allowed' END,
                        CASE WHEN observed IS NULL THEN 'observed_required' END,
                        CASE WHEN observed IS NOT NULL AND observed NOT IN ('running', 'stopped', 'not-found')
                             THEN 'observed_allowed' END,
                        CASE WHEN NOT known THEN 'host_known' END], lambda x: x IS NOT NULL) AS reasons
    FROM v
)
SELECT check_id, desired, len(reasons) = 0 AS valid, reasons FROM r
