-- Server errors per log file, split into incidents by gaps over five minutes, with the lines around each start.
WITH l AS (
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
), e AS (
    SELECT log_file, ts, client_ip, lag(ts) OVER (PARTITION BY log_file ORDER BY ts) AS before FROM req WHERE status BETWEEN 500 AND 599
), n AS (
    SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY log_file ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM e
), i AS (
    SELECT log_file, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors, count(DISTINCT client_ip) AS clients
    FROM n GROUP BY log_file, incident
)
SELECT i.*, (SELECT list(line_no ORDER BY line_no) FROM req
             WHERE req.log_file = i.log_file AND req.ts BETWEEN i.started_at - INTERVAL 5 MINUTE AND i.started_at) AS recent_lines
FROM i
