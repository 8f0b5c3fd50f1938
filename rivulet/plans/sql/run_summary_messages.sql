-- A summary message per finished run.
WITH e AS (
    SELECT DISTINCT run_id, job, step, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
           ts, runner
    FROM run_events
), ev AS (SELECT * FROM e WHERE status IN ('start', 'success', 'failure', 'aborted')), fin AS (
    SELECT run_id, max(job) AS job, max(runner) AS runner,
           min(ts) FILTER (WHERE status = 'start') AS started_at,
           max(ts) FILTER (WHERE status IN ('success', 'failure')) AS ended_at,
           arg_max(status, (ts, status)) FILTER (WHERE status IN ('success', 'failure')) AS outcome
    FROM ev WHERE step IS NULL AND ts IS NOT NULL GROUP BY run_id
), done AS (SELECT * FROM fin WHERE started_at IS NOT NULL AND ended_at IS NOT NULL), o AS (SELECT run_id, line_no, line, instr(line, '=') AS eq FROM run_output),
c AS (
    SELECT run_id, line_no, trim(substr(line, 1, eq - 1), ' ' || chr(9)) AS name,
           trim(substr(line, eq + 1), ' ' || chr(9)) AS value
    FROM o WHERE eq > 0
), ok AS (SELECT * FROM c WHERE value <> '' AND name <> '' AND NOT regexp_matches(name, '[\s\x0b${}\\]')),
ver AS (SELECT run_id, value FROM ok WHERE name = 'version' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) = 1)
SELECT done.run_id, 'Job ' || job || ' run ' || done.run_id || ' ' || outcome || ' on ' || runner
       || ' (version=' || coalesce(ver.value, 'n/a') || ')' AS message
FROM done LEFT JOIN ver ON done.run_id = ver.run_id
