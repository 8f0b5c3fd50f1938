-- Duration and outcome of each finished run.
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
), done AS (SELECT * FROM fin WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT run_id, job, runner, started_at, ended_at, outcome,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_s
FROM done
