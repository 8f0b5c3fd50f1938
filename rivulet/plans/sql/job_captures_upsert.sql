-- Per job and captured name, the value of the latest run.
WITH o AS (SELECT run_id, line_no, line, instr(line, '=') AS eq FROM run_output),
c AS (
    SELECT run_id, line_no, trim(substr(line, 1, eq - 1), ' ' || chr(9)) AS name,
           trim(substr(line, eq + 1), ' ' || chr(9)) AS value
    FROM o WHERE eq > 0
), ok AS (SELECT * FROM c WHERE value <> '' AND name <> '' AND NOT regexp_matches(name, '[\s\x0b${}\\]')),
cap AS (SELECT run_id, name, value FROM ok QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY line_no DESC) = 1), t AS (SELECT run_id, max(job) AS job, min(ts) AS as_of FROM run_events GROUP BY run_id HAVING min(ts) IS NOT NULL)
SELECT job, name, value, cap.run_id, as_of FROM cap JOIN t USING (run_id)
QUALIFY row_number() OVER (PARTITION BY job, name ORDER BY as_of DESC, cap.run_id DESC) = 1
