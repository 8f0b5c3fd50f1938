-- One map of captured name -> value per run; the last line wins.
WITH o AS (SELECT run_id, line_no, line, instr(line, '=') AS eq FROM run_output),
c AS (
    SELECT run_id, line_no, trim(substr(line, 1, eq - 1), ' ' || chr(9)) AS name,
           trim(substr(line, eq + 1), ' ' || chr(9)) AS value
    FROM o WHERE eq > 0
), ok AS (SELECT * FROM c WHERE value <> '' AND name <> '' AND NOT regexp_matches(name, '[\s\x0b${}\\]')),
cap AS (SELECT run_id, name, value FROM ok QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY line_no DESC) = 1)
SELECT run_id, map_from_entries(list({'k': name, 'v': value})) AS pairs FROM cap GROUP BY run_id
