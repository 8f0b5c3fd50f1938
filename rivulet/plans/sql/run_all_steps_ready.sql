-- Runs that succeeded in every step of their job, and when.
WITH e AS (
    SELECT DISTINCT run_id, job, step, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
           ts, runner
    FROM run_events
), ev AS (SELECT * FROM e WHERE status IN ('start', 'success', 'failure', 'aborted')), s AS (SELECT * FROM ev WHERE ts IS NOT NULL),
js AS (SELECT job, count(DISTINCT step) AS steps FROM s WHERE step IS NOT NULL GROUP BY job),
ok AS (SELECT run_id, job, step, min(ts) AS ok_at FROM s WHERE step IS NOT NULL AND status = 'success' GROUP BY ALL),
pr AS (SELECT run_id, job, count(*) AS done, max(ok_at) AS ready_at FROM ok GROUP BY ALL)
SELECT run_id, pr.job, ready_at, CAST(steps AS INTEGER) AS steps FROM pr JOIN js ON pr.job = js.job WHERE done = steps
