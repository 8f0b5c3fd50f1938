-- Per run, the earliest successful step (ties by step name).
WITH e AS (
    SELECT DISTINCT run_id, job, step, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
           ts, runner
    FROM run_events
), ev AS (SELECT * FROM e WHERE status IN ('start', 'success', 'failure', 'aborted'))
SELECT run_id, step, ts FROM ev WHERE step IS NOT NULL AND status = 'success' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts, step) = 1
