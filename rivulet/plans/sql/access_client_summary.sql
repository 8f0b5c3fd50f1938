-- Requests, errors, bytes and first/last time per client.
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
)
SELECT client_ip, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       coalesce(sum(bytes), 0)::BIGINT AS bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM req GROUP BY client_ip
