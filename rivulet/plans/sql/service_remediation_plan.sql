-- Commands for host services that differ from the desired state, in order of each dispatch.
WITH c AS (SELECT DISTINCT * FROM service_checks),
l AS (
    SELECT host, service, lower(trim(desired)) AS desired, observed FROM c
    QUALIFY row_number() OVER (PARTITION BY host, service ORDER BY checked_at DESC, check_id DESC) = 1
), a AS (
    SELECT host, service, CASE WHEN desired = 'running' AND observed = 'stopped' THEN 'start'
                               WHEN desired = 'running' AND observed = 'not-found' THEN 'install'
                               WHEN desired = 'stopped' AND observed = 'running' THEN 'stop' END AS action FROM l
), n AS (
    SELECT name AS host, lower(trim(attrs['osFamily'])) AS os_family,
           CASE WHEN regexp_full_match(attrs['rank'], '[0-9]+') THEN TRY_CAST(attrs['rank'] AS INTEGER) END AS rank FROM nodes
), t AS (
    SELECT * FROM (VALUES ('unix', 'start', 'sudo /etc/init.d/', ' start'), ('unix', 'stop', 'sudo /etc/init.d/', ' stop'),
                          ('unix', 'install', 'sudo apt-get install -y ', ''), ('windows', 'start', 'Start-Service -Name ', ''),
                          ('windows', 'stop', 'Stop-Service -Name ', ''), ('windows', 'install', 'Install-WindowsFeature -Name ', ''))
    v(os_family, action, before, after)
)
SELECT host, service, action, os_family, before || service || after AS command,
       row_number() OVER (PARTITION BY service, action ORDER BY rank NULLS LAST, host) AS position
FROM a JOIN n USING (host) JOIN t USING (os_family, action)
