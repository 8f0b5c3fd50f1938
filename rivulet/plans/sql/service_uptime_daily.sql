-- Seconds up, down and unknown per host, service and UTC day.
WITH c AS (
    SELECT host, service, epoch_us(checked_at) AS a, observed FROM service_checks
    QUALIFY row_number() OVER (PARTITION BY host, service, checked_at ORDER BY check_id DESC) = 1
), s AS (
    SELECT *, lead(a) OVER (PARTITION BY host, service ORDER BY a) AS b FROM c
), d AS (
    SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS day FROM s WHERE b IS NOT NULL
), p AS (
    SELECT host, service, day, observed, least(b, (day + 1) * 86400000000) - greatest(a, day * 86400000000) AS us FROM d
), g AS (
    SELECT host, service, DATE '1970-01-01' + day::INTEGER AS day, coalesce(sum(us) FILTER (observed = 'running'), 0) / 1e6 AS up_s,
           coalesce(sum(us) FILTER (observed IN ('stopped', 'not-found')), 0) / 1e6 AS down_s, sum(us) / 1e6 AS all_s FROM p GROUP BY ALL
)
SELECT host, service, day, up_s, down_s, round(all_s - up_s - down_s, 6) AS unknown_s,
       CASE WHEN up_s + down_s > 0 THEN up_s / (up_s + down_s) END AS uptime FROM g
