-- Runs without a run-level outcome, with their last known step and status.
WITH e AS (
    SELECT DISTINCT run_id, job, step, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
           ts, runner
    FROM run_events
), ev AS (SELECT * FROM e WHERE status IN ('start', 'success', 'failure', 'aborted')), g AS (
    SELECT run_id, max(job) AS job, max(runner) AS runner,
           max(CASE WHEN step IS NULL AND status IN ('success', 'failure') THEN 1 ELSE 0 END) AS done
    FROM ev GROUP BY run_id
), last AS (
    SELECT run_id, ts AS last_ts, step AS last_step, status AS last_status FROM ev WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC,
        list_position(['aborted', 'failure', 'success', 'start'], status), coalesce(step, '')) = 1
)
SELECT g.run_id, job, runner, last_ts, last_step, last_status FROM g LEFT JOIN last USING (run_id) WHERE done = 0
