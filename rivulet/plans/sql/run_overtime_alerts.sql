-- Finished runs that took longer than the average of their job's successful runs that had ended by their start.
WITH e AS (
    SELECT run_id, job, ts, lower(trim(status, E' \t\n\x0b\x0c\r')) AS status FROM run_events WHERE step IS NULL AND ts IS NOT NULL
), runs AS (
    SELECT run_id, arg_min(job, (ts, job)) FILTER (WHERE status = 'start') AS job, min(ts) FILTER (WHERE status = 'start') AS started_at,
           max(ts) FILTER (WHERE status IN ('success', 'failure')) AS ended_at,
           arg_max(status, (ts, status)) FILTER (WHERE status IN ('success', 'failure')) AS outcome
    FROM e GROUP BY run_id HAVING started_at IS NOT NULL AND ended_at IS NOT NULL
), timed AS (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS us FROM runs)
SELECT r.run_id, r.job, r.started_at, r.outcome, r.us / 1e6 AS duration_s, sum(p.us) / count(*) / 1e6 AS average_s, count(*) AS earlier_runs
FROM timed r JOIN timed p ON p.job = r.job AND p.outcome = 'success' AND p.ended_at <= r.started_at AND p.run_id != r.run_id
GROUP BY ALL HAVING r.us * count(*) > sum(p.us)
