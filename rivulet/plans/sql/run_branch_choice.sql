-- Stable 60/40 branch per run.
WITH r AS (SELECT DISTINCT run_id FROM run_events),
b AS (SELECT run_id, CAST(CAST('0x' || substr(md5('branch:' || run_id), 1, 8) AS BIGINT) % 5 + 1 AS INTEGER) AS i FROM r)
SELECT run_id, i, CASE WHEN i IN (3, 4, 5) THEN 'task_2' ELSE 'task_3' END AS branch FROM b
