-- Per job and UTC day of the first event: runs, failures, aborts, failure rate.
WITH e AS (
    SELECT DISTINCT run_id, job, step, lower(trim(status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS status,
           ts, runner
    FROM run_events
), ev AS (SELECT * FROM e WHERE status IN ('start', 'success', 'failure', 'aborted')), r AS (
    SELECT run_id, max(job) AS job, min(ts) AS first_ts,
           max(CASE WHEN step IS NULL AND status = 'failure' THEN 1 ELSE 0 END) AS failed,
           max(CASE WHEN status = 'aborted' THEN 1 ELSE 0 END) AS aborted
    FROM ev GROUP BY run_id
)
SELECT job, CAST(DATE '1970-01-01' + CAST(epoch_us(first_ts) // 86400000000 AS INTEGER) AS DATE) AS day,
       count(*) AS runs, sum(failed)::BIGINT AS failures, sum(aborted)::BIGINT AS aborted,
       sum(failed) / count(*) AS failure_rate
FROM r WHERE first_ts IS NOT NULL GROUP BY 1, 2
