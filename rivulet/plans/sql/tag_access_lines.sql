-- Raw lines tagged server_error (5xx after the request), not_found (404) and robot ('bot', any case).
WITH l AS (SELECT DISTINCT log_file, line_no, line FROM access_lines),
t AS (
    SELECT log_file, line_no,
           list_filter([CASE WHEN regexp_matches(line, '" 5[0-9][0-9] ') THEN 'server_error' END,
                        CASE WHEN contains(line, '" 404 ') THEN 'not_found' END,
                        CASE WHEN regexp_matches(line, '(?i)bot') THEN 'robot' END], lambda x: x IS NOT NULL) AS tags
    FROM l
)
SELECT log_file, line_no, tags FROM t WHERE len(tags) > 0
