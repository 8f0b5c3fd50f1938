-- Runs of three or more consecutive valid readings above 25 per sensor.
WITH m AS (
    SELECT DISTINCT ON (message_id) message_id, sender, published_at, decode(body) AS txt
    FROM queue_messages WHERE exchange = '' AND routing_key = 'temperature'
), v AS (
    SELECT message_id, sender, published_at, TRY_CAST(txt AS INTEGER) AS t FROM m
    WHERE regexp_full_match(txt, '-?[0-9]+') AND TRY_CAST(txt AS INTEGER) IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY sender ORDER BY published_at, message_id) AS rn FROM v
), h AS (
    SELECT *, rn - row_number() OVER (PARTITION BY sender ORDER BY published_at, message_id) AS grp FROM o WHERE t > 25
)
SELECT sender, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS readings,
       max(t) AS max_temp
FROM h GROUP BY sender, grp HAVING count(*) >= 3
