-- Per env and OS family: nodes, nodes with reconciled services, nodes whose actions are all 'none'.
WITH c AS (SELECT DISTINCT * FROM service_checks),
l AS (
    SELECT host, service, lower(trim(desired)) AS desired, observed FROM c
    QUALIFY row_number() OVER (PARTITION BY host, service ORDER BY checked_at DESC, check_id DESC) = 1
), a AS (
    SELECT host, CASE WHEN desired IS NULL OR desired NOT IN ('running', 'stopped') THEN 'invalid'
                      WHEN observed IS NULL THEN 'unknown'
                      WHEN desired = 'running' AND observed = 'stopped' THEN 'start'
                      WHEN desired = 'running' AND observed = 'not-found' THEN 'install'
                      WHEN desired = 'stopped' AND observed = 'running' THEN 'stop'
                      ELSE 'none' END AS action
    FROM l
), h AS (SELECT host, count(*) AS services, count(*) FILTER (WHERE action <> 'none') AS off FROM a GROUP BY host)
SELECT lower(trim(n.attrs['env'])) AS env, lower(trim(n.attrs['osFamily'])) AS os_family, count(*) AS nodes,
       count(*) FILTER (WHERE h.services > 0) AS checked_nodes,
       count(*) FILTER (WHERE h.services > 0 AND h.off = 0) AS compliant_nodes
FROM nodes n LEFT JOIN h ON n.name = h.host
GROUP BY 1, 2
