-- Latest observed state per host, one column per service.
WITH c AS (SELECT DISTINCT * FROM service_checks),
l AS (
    SELECT host, service, observed FROM c
    QUALIFY row_number() OVER (PARTITION BY host, service ORDER BY checked_at DESC, check_id DESC) = 1
)
SELECT host,
       max(observed) FILTER (WHERE service = 'nginx') AS nginx,
       max(observed) FILTER (WHERE service = 'postgres') AS postgres,
       max(observed) FILTER (WHERE service = 'redis') AS redis,
       max(observed) FILTER (WHERE service = 'cron') AS cron,
       max(observed) FILTER (WHERE service = 'sshd') AS sshd,
       max(observed) FILTER (WHERE service = 'fortune') AS fortune,
       max(observed) FILTER (WHERE service = 'W32Time') AS W32Time
FROM l GROUP BY host
