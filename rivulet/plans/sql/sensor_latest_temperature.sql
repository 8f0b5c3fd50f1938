-- Newest valid temperature per sensor (30 when none), its time and the number of valid readings.
WITH m AS (
    SELECT DISTINCT ON (message_id) message_id, sender, published_at, decode(body) AS txt
    FROM queue_messages WHERE exchange = '' AND routing_key = 'temperature'
), d AS (
    SELECT *, CASE WHEN regexp_full_match(txt, '-?[0-9]+') THEN TRY_CAST(txt AS INTEGER) END AS t FROM m
), best AS (
    SELECT sender, t, published_at FROM d WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY published_at DESC, message_id DESC) = 1
), s AS (SELECT sender, count(t) AS readings FROM d GROUP BY sender)
SELECT s.sender, coalesce(best.t, 30) AS temperature, best.published_at AS as_of, s.readings
FROM s LEFT JOIN best USING (sender)
