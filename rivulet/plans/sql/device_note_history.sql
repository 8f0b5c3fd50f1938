-- The spans in which each value of each key held; a tombstone ends a span.
WITH r AS (SELECT DISTINCT partition, "offset", key, value, "timestamp" FROM topic_records
           WHERE topic = 'device-notes' AND key IS NOT NULL),
one AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY "offset" DESC, partition DESC) = 1),
marked AS (SELECT *, lag(value) OVER w IS DISTINCT FROM value OR row_number() OVER w = 1 AS changed FROM one
           WINDOW w AS (PARTITION BY key ORDER BY "timestamp")),
spans AS (SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") AS valid_to FROM marked WHERE changed)
SELECT decode(key) AS key, decode(value) AS value, "timestamp" AS valid_from, valid_to FROM spans WHERE value IS NOT NULL
