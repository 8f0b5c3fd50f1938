-- Requests and server errors in the five minutes before each finished run started and after it ended.
WITH e AS (
    SELECT run_id, job, ts, lower(trim(status, E' \t\n\x0b\x0c\r')) AS status FROM run_events WHERE step IS NULL AND ts IS NOT NULL
), runs AS (
    SELECT run_id, arg_min(job, (ts, job)) FILTER (WHERE status = 'start') AS job, min(ts) FILTER (WHERE status = 'start') AS started_at,
           max(ts) FILTER (WHERE status IN ('success', 'failure')) AS ended_at,
           arg_max(status, (ts, status)) FILTER (WHERE status IN ('success', 'failure')) AS outcome
    FROM e GROUP BY run_id HAVING started_at IS NOT NULL AND ended_at IS NOT NULL
), l AS (
    SELECT DISTINCT log_file, line_no, line FROM access_lines
), p AS (
    SELECT log_file, line_no, line,
           regexp_full_match(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" ([0-9]+) ([0-9]+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"\z') AS m,
           regexp_extract(line, '^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" ([0-9]+) ([0-9]+|-) "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"\z',
                          ['client_ip', 'ident', 'auth_user', 'tm', 'method', 'target', 'protocol', 'status',
                           'nbytes', 'referrer', 'user_agent']) AS f
    FROM l
), q AS (
    SELECT log_file, line_no, line, m, f.client_ip AS client_ip, nullif(f.ident, '-') AS ident,
           nullif(f.auth_user, '-') AS auth_user, try_strptime(f.tm, '%d/%b/%Y:%H:%M:%S %z') AS ts,
           f.method AS method, f.target AS target, f.protocol AS protocol, TRY_CAST(f.status AS INTEGER) AS status,
           f.nbytes AS nbytes, TRY_CAST(nullif(f.nbytes, '-') AS BIGINT) AS bytes,
           nullif(f.referrer, '-') AS referrer, nullif(f.user_agent, '-') AS user_agent
    FROM p
), parsed AS (
    SELECT *, coalesce(m AND ts IS NOT NULL AND status IS NOT NULL AND (nbytes = '-' OR bytes IS NOT NULL), false) AS ok
    FROM q
), req AS (
    SELECT log_file, line_no, client_ip, ident, auth_user, ts, method, target, protocol, status, bytes, referrer,
           user_agent
    FROM parsed WHERE ok
), n AS (
    SELECT run_id, job, outcome,
           count(*) FILTER (WHERE ts >= started_at - INTERVAL 5 MINUTE AND ts < started_at) AS requests_before,
           count(*) FILTER (WHERE ts >= started_at - INTERVAL 5 MINUTE AND ts < started_at AND status BETWEEN 500 AND 599) AS errors_before,
           count(*) FILTER (WHERE ts >= ended_at AND ts < ended_at + INTERVAL 5 MINUTE) AS requests_after,
           count(*) FILTER (WHERE ts >= ended_at AND ts < ended_at + INTERVAL 5 MINUTE AND status BETWEEN 500 AND 599) AS errors_after
    FROM runs JOIN req ON ts >= least(started_at - INTERVAL 5 MINUTE, ended_at) AND ts < greatest(started_at, ended_at + INTERVAL 5 MINUTE)
    GROUP BY ALL
)
SELECT *, errors_after / nullif(requests_after, 0) - errors_before / nullif(requests_before, 0) AS error_rate_change
FROM n WHERE requests_before > 0 OR requests_after > 0
