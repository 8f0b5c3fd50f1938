-- One notification per run-level start, success or failure event.
WITH e AS (
    SELECT DISTINCT run_id, job, step, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
           ts, runner
    FROM run_events
), ev AS (SELECT * FROM e WHERE status IN ('start', 'success', 'failure', 'aborted'))
SELECT run_id, job, 'on' || status AS trigger, ts, runner FROM ev
WHERE step IS NULL AND status IN ('start', 'success', 'failure')
